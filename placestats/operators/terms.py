"""Watch-term lists and term matching.

Two matching rules:

* substring: the text contains the term anywhere, case-sensitive, with no
  word boundary ('tab' hits 'tabby'); regex characters are literal;
* phrase: some token, or run of 2..7 consecutive tokens joined by one space,
  equals the term exactly.

A term list of proven small size is attached to every post as one array
value (a scalar subquery, evaluated once per query) and tested with
higher-order functions, so posts are never shuffled for matching.  A list
too large for that is matched by equi-joins instead: phrases are exploded
and joined on the phrase; substrings are found through fixed-length
character grams joined on a term's leading gram and then verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placestats.functions.text import MAX_PHRASE_TOKENS, bind, phrase_bound, split_fields, tokens
from placestats.operators.common import broadcast_if_small, row_count_at_most

# Largest term list matched as an in-row array.
MAX_ARRAY_TERMS = 10_000
# Gram length used to anchor long terms in the join-based substring match.
ANCHOR_CHARS = 4


def term_list(terms: DataFrame) -> DataFrame:
    """Distinct non-empty terms over all lists, compared exactly."""
    return terms.where(F.col("term") != F.lit("")).select("term").distinct()


def term_list_first_field(terms: DataFrame) -> DataFrame:
    """Distinct terms taking only the first comma-separated (CSV) field of
    each line; empty first fields are dropped."""
    first = F.get(split_fields("term", ","), 0)
    return terms.select(first.alias("term")).where(F.col("term") != F.lit("")).distinct()


def terms_by_list(terms: DataFrame) -> DataFrame:
    """Distinct non-empty (list_no, term) pairs."""
    return terms.where(F.col("term") != F.lit("")).select("list_no", "term").distinct()


def fits_in_row(terms: DataFrame) -> bool:
    return row_count_at_most(terms, MAX_ARRAY_TERMS)


def term_array(terms: DataFrame, value: Column | None = None) -> Column:
    """The whole (small) list as one array value, sorted for determinism."""
    v = value if value is not None else F.col("term")
    return terms.select(F.array_sort(F.collect_set(v))).scalar()


def substring_flag(posts: DataFrame, terms: DataFrame, text: str = "text", out: str = "hit") -> DataFrame:
    """Posts with boolean ``out``: the text contains some term."""
    terms = term_list(terms) if "list_no" in terms.columns else terms
    if fits_in_row(terms):
        with_terms = posts.withColumn("_terms", term_array(terms))
        hit = bind(F.col(text), lambda txt: F.exists("_terms", lambda t: txt.contains(t)))
        return with_terms.withColumn(out, hit).drop("_terms")
    hit_ids = substring_hits_by_join(posts.select("line_id", text), terms, text).select("line_id").distinct()
    return posts.join(hit_ids.withColumn(out, F.lit(True)), "line_id", "left").withColumn(
        out, F.coalesce(F.col(out), F.lit(False))
    )


def substring_hits(posts: DataFrame, terms: DataFrame, text: str = "text") -> DataFrame:
    """(line_id, term) for every term the text contains."""
    terms = term_list(terms) if "list_no" in terms.columns else terms
    in_row = substring_hit_terms(posts, terms, text)
    if in_row is not None:
        return in_row.select("line_id", F.explode("hit_terms").alias("term"))
    return substring_hits_by_join(posts, terms, text)


def substring_hit_terms(posts: DataFrame, terms: DataFrame, text: str = "text", out: str = "hit_terms") -> DataFrame | None:
    """Posts with ``out``: the terms that the text contains.  None when the
    list is too large to ride in a row."""
    if not fits_in_row(terms):
        return None
    found = bind(F.col(text), lambda txt: F.filter("_terms", lambda t: txt.contains(t)))
    return posts.withColumn("_terms", term_array(terms)).withColumn(out, found).drop("_terms")


def substring_hits_by_join(posts: DataFrame, terms: DataFrame, text: str = "text") -> DataFrame:
    """Join-based substring match for term lists of any size.

    Every term is anchored by its first ANCHOR_CHARS characters, or all of a
    shorter one.  The distinct runs of those lengths in each text are
    equi-joined to the anchors, without the text.  Each candidate then fetches
    its text once and is verified.  Exact: a term occurs in a text only where
    its anchor does.
    """
    t = terms.select("term", F.substring("term", 1, ANCHOR_CHARS).alias("gram"))
    lengths = sorted(r[0] for r in t.select(F.length("gram")).distinct().collect())

    def runs(txt: Column, n: int) -> Column:
        places = F.when(F.length(txt) >= n, F.sequence(F.lit(1), F.length(txt) - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda at: F.substring(txt, at, F.lit(n)))

    def grams(txt: Column) -> Column:
        return F.array_distinct(F.concat(F.array().cast("array<string>"), *[runs(txt, n) for n in lengths]))

    cand = posts.select("line_id", F.explode(bind(F.col(text), grams)).alias("gram")).join(t, "gram").select("line_id", "term")
    return posts.select("line_id", text).join(cand, "line_id").where(F.col(text).contains(F.col("term"))).select("line_id", "term").distinct()


def small_list_token_counts(terms: DataFrame, max_n: int = MAX_PHRASE_TOKENS) -> list[int] | None:
    """The distinct token counts (up to ``max_n``) of a list that fits in a
    row, or None when the list is too large for that; one pass over at most
    MAX_ARRAY_TERMS + 1 rows answers both."""
    row = terms.limit(MAX_ARRAY_TERMS + 1).agg(
        F.count(F.lit(1)).alias("n"),
        F.collect_set(F.when(F.size(tokens("term")) <= max_n, F.size(tokens("term")))).alias("lengths"),
    ).first()
    if row["n"] > MAX_ARRAY_TERMS:
        return None
    return sorted(row["lengths"])


def _run_of(toks: Column, n: int):
    """Lambda: the run of ``n`` tokens starting at a 1-based position."""
    return lambda s: F.array_join(F.slice(toks, s, F.lit(n)), " ")


def phrases_of_lengths(toks: Column, lengths: list[int], max_n: int, whole_text: bool) -> Column:
    """Every run of exactly n tokens for each n in ``lengths`` that the text
    allows (n <= min(max_n, k), or k - 1 when runs stop short of the text;
    single tokens are always allowed)."""

    def build(t):
        k = F.size(t)
        bound = phrase_bound(t, max_n, whole_text)
        parts = []
        for n in lengths:
            if n == 1:
                parts.append(t)
                continue
            runs = F.transform(F.sequence(F.lit(1), k - F.lit(n) + 1), _run_of(t, n))
            parts.append(F.when(bound >= F.lit(n), runs).otherwise(F.array().cast("array<string>")))
        if not parts:
            return F.array().cast("array<string>")
        return parts[0] if len(parts) == 1 else F.concat(*parts)

    return bind(toks, build)


def phrase_flag(
    posts: DataFrame,
    terms: DataFrame,
    text: str = "text",
    out: str = "hit",
    max_n: int = MAX_PHRASE_TOKENS,
    whole_text: bool = True,
) -> DataFrame:
    """Posts with boolean ``out``: some phrase of the text equals a term.

    For a list that fits in a row, only runs whose length some term has are
    built, and they are tested against the list with a hash-based overlap.
    """
    terms = term_list(terms) if "list_no" in terms.columns else terms
    toks = tokens(text)
    lengths = small_list_token_counts(terms, max_n)
    if lengths is not None:
        ph = phrases_of_lengths(toks, lengths, max_n, whole_text)
        with_terms = posts.withColumn("_terms", term_array(terms))
        return with_terms.withColumn(
            out, F.coalesce(F.arrays_overlap(ph, F.col("_terms")), F.lit(False))
        ).drop("_terms")
    hit_ids = (
        phrase_hits_by_join(posts.select("line_id", text), terms, text, max_n, whole_text)
        .select("line_id")
        .distinct()
    )
    return posts.join(hit_ids.withColumn(out, F.lit(True)), "line_id", "left").withColumn(
        out, F.coalesce(F.col(out), F.lit(False))
    )


def post_phrases(posts: DataFrame, text: str = "text", max_n: int = MAX_PHRASE_TOKENS, whole_text: bool = True) -> DataFrame:
    """One row per (line_id, start, n) with the phrase text.

    The rows are spread out first, by start and then by length, and each joins
    its own words: compiled code does that several times faster than a
    function over the arrays of a post.
    """
    words = posts.select("line_id", tokens(text).alias("_t"))
    starts = words.select("line_id", "_t", F.explode(F.sequence(F.lit(1), F.size("_t"))).alias("start"))
    longest = starts.select("line_id", "start", F.slice("_t", F.col("start"), phrase_bound(F.col("_t"), max_n, whole_text)).alias("_w"))
    runs = longest.select("line_id", "start", "_w", F.explode(F.sequence(F.lit(1), F.size("_w"))).alias("n"))
    return runs.select("line_id", "start", "n", F.array_join(F.slice("_w", 1, F.col("n")), " ").alias("phrase"))


def phrase_hits_by_join(
    posts: DataFrame, terms: DataFrame, text: str = "text", max_n: int = MAX_PHRASE_TOKENS, whole_text: bool = True
) -> DataFrame:
    """(line_id, term) pairs by an equi-join of exploded phrases on the term."""
    ph = post_phrases(posts, text, max_n, whole_text)
    return ph.join(terms.select(F.col("term").alias("phrase")), "phrase").select(
        "line_id", F.col("phrase").alias("term")
    ).distinct()


def phrase_hit_terms(posts: DataFrame, terms: DataFrame, text: str = "text", out: str = "hit_terms") -> DataFrame | None:
    """Posts with ``out``: the distinct terms equal to a phrase of the text,
    computed in the row.  None when the list is too large to ride in a row
    (use the join-based ``phrase_hits`` then)."""
    terms = term_list(terms) if "list_no" in terms.columns else terms
    lengths = small_list_token_counts(terms)
    if lengths is None:
        return None
    ph = phrases_of_lengths(tokens(text), lengths, MAX_PHRASE_TOKENS, True)
    return posts.withColumn("_terms", term_array(terms)).withColumn(
        out, F.array_intersect(F.array_distinct(ph), F.col("_terms"))
    ).drop("_terms")


def phrase_hits(posts: DataFrame, terms: DataFrame, text: str = "text") -> DataFrame:
    """(line_id, term) for every term equal to a phrase of the text."""
    terms = term_list(terms) if "list_no" in terms.columns else terms
    in_row = phrase_hit_terms(posts, terms, text)
    if in_row is not None:
        return in_row.select("line_id", F.explode("hit_terms").alias("term"))
    return phrase_hits_by_join(posts, terms, text)


def with_hit_terms(posts: DataFrame, terms: DataFrame, phrases: bool, text: str = "text") -> DataFrame:
    """Posts with at least one hit, and ``hit_terms``: the distinct terms that
    the text contains or, with ``phrases``, that equal one of its phrases."""
    terms = term_list(terms)
    found = phrase_hit_terms(posts, terms, text) if phrases else substring_hit_terms(posts, terms, text)
    if found is not None:
        return found.where(F.size("hit_terms") > 0)
    hits = phrase_hits_by_join(posts, terms, text) if phrases else substring_hits_by_join(posts, terms, text)
    return posts.join(hits.groupBy("line_id").agg(F.collect_list("term").alias("hit_terms")), "line_id")


def per_list(hits: DataFrame, terms: DataFrame) -> DataFrame:
    """``hits`` with ``list_no`` in place of ``term``: one row for each list
    that the hits belong to, so a term in both lists counts for each."""
    return hits.join(broadcast_if_small(terms_by_list(terms)), "term").drop("term").distinct()
