"""The operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placestats.llm import infill, language_model, merges, mixing, quality, rules, simhash, subwords, topk, toxicity, url_reputation, vector_codes, warc
from placestats.llm.batches import add_columns, labelled_sample
from placestats.operators.common import new_shared_path
from placestats.sources.tables import read_table

#: Rated documents to learn from, of each grade: junk, usable, good.
GRADED = {0: 2000, 1: 2000, 2: 3000}
#: Labelled documents to learn from: not toxic, toxic.
TOXIC = {0: 5000, 1: 1500}
TOXIC_FROM = 0.3
USABLE_FROM = 0.5
URL_RULES = [
    url_reputation.Rule("allow", "org/"),
    url_reputation.Rule("block", "example.org/es/"),
    url_reputation.Rule("block", "example.org/en/1"),
    url_reputation.Rule("allow", "com/fr/"),
    url_reputation.Rule("block", "com/de/"),
]


def fold(id_col: str, parts: int) -> Column:
    """A stable split of rows by their id."""
    return F.crc32(F.col(id_col).cast("string")) % parts


def toxicity_lexicon(spark: SparkSession, docs: DataFrame, sf_dir: str) -> toxicity.Lexicon:
    """Learned without the quarter of the documents that is held out."""
    labels = read_table(spark, sf_dir, "labels").where(fold("doc_id", 4) != 2)
    labels = labels.select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("label"))
    return toxicity.train(labelled_sample(docs, labels, TOXIC, "doc_id", "text"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How toxic every document is, from 0 to 1."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_lexicon(spark, docs, sf_dir))
    return scored.select(
        "doc_id",
        F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def quality_model(spark: SparkSession, docs: DataFrame, sf_dir: str) -> quality.OrdinalModel:
    """Grades: 0 for low quality, 1 for good but toxic text, 2 for good text."""
    good, toxic = F.col("quality") == 1, F.col("toxic") == 1
    grade = F.when(~good, 0).when(good & toxic, 1).when(good, 2)
    labels = read_table(spark, sf_dir, "labels").select(F.col("doc_id").alias("id"), grade.alias("label"))
    return quality.train(labelled_sample(docs, labels, GRADED, "doc_id", "text"))


def quality_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected grade of every document and whether it is good enough to keep."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = quality.score(docs, quality_model(spark, docs, sf_dir))
    return scored.select("doc_id", "expected_grade", "p_min_grade", (F.col("p_min_grade") >= USABLE_FROM).alias("kept"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every 50th vector."""
    found = topk.top_k(read_table(spark, sf_dir, "embeddings").select("vec_id", "embedding"), "id % 50 = 0", k=5)
    return found.select("query_id", F.col("rank").cast("int"), F.col("id").alias("vec_id"), "score")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document stands in a mix that evens out the sources' sizes."""
    return mixing.mix(read_table(spark, sf_dir, "documents").select("doc_id", "source"))


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page and return the capture history.

    Pages carry no time of capture, but their ids were given in its order, so
    ids count seconds.
    """
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    return warc.archive(pages, new_shared_path(spark, "warc"), captured_at=F.timestamp_seconds("page_id"))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rule ledger of every document, with the verdict of the newest policy."""
    rows = rules.ledger(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return rows.select("*", (~rules.passes("base")).alias("base_failed"), rules.passes("2").alias("kept"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    vocabulary = subwords.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return subwords.encode(docs, vocabulary).select("doc_id", "tokens", F.size("tokens").alias("n_tokens"), "round_trip")


def language_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of every document under a model of nine tenths of them."""
    return language_model.score_texts(read_table(spark, sf_dir, "documents").select("doc_id", "text"), fold("doc_id", 10))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether to allow or block every page."""
    return url_reputation.judge(read_table(spark, sf_dir, "pages").select("page_id", "url"), URL_RULES)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents").select("doc_id", "text"), words=4, distance=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector as eight 4-bit codes, and what that loses for it and its label."""
    coded, books = vector_codes.compress(read_table(spark, sf_dir, "embeddings").select("vec_id", "embedding", "label"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    summed = vector_codes.error_by_label(coded.drop("embedding"), "label")
    return summed.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def infill_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document rearranged for infilling and put back again."""
    made = infill.transform(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    back = infill.restored(F.col("infill"), F.col("form"))
    return made.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("infill", 256).alias("output_sha256"),
        F.sha2(back, 256).alias("restored_sha256"),
    )


def word_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def digests(texts: pa.Array) -> list[pa.Array]:
        tokens = merges.tokens_of(texts, path)
        ids, at = tokens.flatten().to_numpy().astype("<u4"), tokens.offsets.to_numpy()
        of_ids = [hashlib.sha256(ids[a:b].tobytes()).hexdigest() for a, b in zip(at, at[1:], strict=False)]
        of_text = [hashlib.sha256(t).hexdigest() for t in merges.text_of(tokens, path).cast(pa.binary()).to_pylist()]
        return [tokens.value_lengths().cast(pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())]

    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return add_columns(docs, "text", "n_tokens long, ids_sha256 string, decoded_sha256 string", digests).drop("text")
