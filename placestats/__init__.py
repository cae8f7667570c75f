"""placestats: place-based event statistics as Spark DataFrame jobs.

Three families of jobs, all expressed with Spark's built-in DataFrame
expressions so that Catalyst plans them and whole-stage codegen runs them:

* segment trend: place parking tickets on street segments by borough,
  street name, side and house-number range, count them per year and fit a
  least-squares slope;
* zone rate: keep geotagged posts that mention a watch term, place each post
  in a census-like zone (polygon) and divide the counts by population;
* rare words: pick the rarest words of each matching post and rank the words
  picked most often.

Package layout:

* ``sources``   readers (CSV, delimited text, GeoJSON, term lists, tables)
                and sinks (tuple-style text, CSV, versioned tables);
* ``functions`` column expressions (house keys, tokens, projection, geometry);
* ``operators`` DataFrame-to-DataFrame building blocks;
* ``plans``     end-to-end jobs over a folder of tables;
* ``streaming`` the same jobs kept current over arriving files.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
