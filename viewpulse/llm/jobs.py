"""Jobs over the tables ``documents``, ``labels``, ``pages``, ``benchmark`` and
``embeddings``: each applies one operator of this package to a whole table."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm import bpe, curriculum, decontamination, filter_audit, quality, sharding, simhash, surrogates, token_files, url_filter, vectors
from viewpulse.sources.files import read_table
from viewpulse.sources.workspace import new_run_dir, written

#: Sections of the example domains with a known verdict.
URL_RULES = [
    url_filter.Rule("org/", allow=True),
    url_filter.Rule("example.org/es/", allow=False),
    url_filter.Rule("example.org/en/1", allow=False),
    url_filter.Rule("com/fr/", allow=True),
    url_filter.Rule("com/de/", allow=False),
]
SHARDS = 40
#: Documents scored below this are rejected.
QUALITY_THRESHOLD = 0.3
#: Words are what stands between blanks, tabs and line ends.
WORDS = r"[^\x20\x09-\x0D]+"
#: Sources take these in turn: one fades, one peaks half-way, one grows.  Over
#: the whole training they weigh 1, 2 and 3.
MIX_SCHEDULES = [
    curriculum.Schedule(((0, 1.5), (1, 0.5))),
    curriculum.Schedule(((0, 1), (0.5, 3), (1, 1))),
    curriculum.Schedule(((0, 1.5), (1, 4.5))),
]


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """``page_id, host, path, rule, block_score, verdict`` for every page.

    The addresses that a rule covers are the labelled table from which the
    model learns to judge the others.
    """
    pages = read_table(spark, tables, "pages").select("page_id", "url")
    by_rule = url_filter.judge(pages, "url", URL_RULES, None).where("rule IS NOT NULL")
    model = url_filter.train(by_rule.withColumn("blocked", F.col("verdict") == "block"), "url", "blocked")
    return url_filter.judge(pages, "url", URL_RULES, model).drop("url")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's shard and slot, with its size and checksum.

    Shards hold equal row counts, at most one apart (law ``rows``).  A null
    text has size 16 and no checksum.
    """
    docs = read_table(spark, tables, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"), F.lit("rows").alias("law"))
    return sharding.assign_shards(docs, "doc_id", SHARDS).withColumn("grown_shard", F.lit(None).cast("int"))


def text_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SimHash fingerprint in hexadecimal and the smallest id
    of its near-duplicate group."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = simhash.near_duplicates(docs, "doc_id", "text", shingle_words=3, max_distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def quality_model(spark: SparkSession, docs: DataFrame, tables: str) -> quality.FactorisationMachine | None:
    """Fitted on labelled documents outside the held-out fifth."""
    labels = read_table(spark, tables, "labels").where(~held_out(F.col("doc_id")))
    return quality.train(docs, labels, "doc_id", "text", "quality")


def held_out(doc_id):
    """True for the fifth of the documents kept for measuring a model."""
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 5 == 0


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    scored = quality.score(docs, "doc_id", "text", quality_model(spark, docs, tables))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """``doc_id, item_id, edits``: every benchmark item found in every document."""
    return decontamination.find_leaks(read_table(spark, tables, "documents"), "doc_id", "text",
                                      read_table(spark, tables, "benchmark"), "item_id", "text")


def vector_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector's links of cosine 0.98 or more within its label, the
    smallest id it reaches and whether it stands for its group."""
    found = vectors.near_duplicates(read_table(spark, tables, "embeddings"), "vec_id", "embedding", "label", 0.98)
    return found.select("vec_id", "n_links", F.col("component").alias("component_id"),
                        (F.col("vec_id") == F.col("component")).alias("kept"))


def token_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Writes every document's token ids as ORC files and describes each
    document from the files: ``doc_id, start, n_tokens, ids_crc32``."""
    path = new_run_dir(spark, "tokens")
    docs = read_table(spark, tables, "documents")
    token_files.write_tokens(docs, "doc_id", "text", token_files.read_tokenizer(), path)
    return token_files.token_spans(spark, path, "doc_id")


def bpe_round_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Every document encoded and decoded: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    return bpe.round_trips(read_table(spark, tables, "documents"), "doc_id", "text", bpe.read_vocabulary())


def private_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with surrogates for personal data: ``doc_id, text, n_replaced``.

    The session may name the secret key in ``viewpulse.surrogates.secret``."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, "text", surrogate_key(spark))


def surrogate_key(spark: SparkSession) -> str:
    """The secret that surrogates depend on; one of its own for a run without a setting."""
    return spark.conf.get("viewpulse.surrogates.secret", None) or secrets.token_hex(32)


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """What a training mix takes from every document, in the order of training:
    ``doc_id, size, source_size, target, taken, positions``."""
    docs = read_table(spark, tables, "documents").select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"))
    return curriculum.mix(docs, "doc_id", "source", "size", MIX_SCHEDULES).drop("source")


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What five text filters remove from each source, in every order: A short
    texts, B repetitive ones, C many capitals, D markup, E copies of an earlier
    document.  ``good_lost`` and ``toxic_lost`` follow the labelled documents."""
    labels = read_table(spark, tables, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    text, words = F.coalesce("text", F.lit("")), F.col("_words")
    docs = read_table(spark, tables, "documents").select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"),
        F.regexp_extract_all(text, F.lit(WORDS), F.lit(0)).alias("_words"))
    judged = written(docs.select(
        "doc_id", "part", F.sha2("text", 256).alias("digest"),
        (F.size(words) < 200).alias("A"), (100 * F.size(F.array_distinct(words)) < 50 * F.size(words)).alias("B"),
        (100 * F.regexp_count("text", F.lit("[A-Z]")) > 2 * F.length("text")).alias("C"),
        F.col("text").rlike(r"[#$%&*|]").alias("D")), "filter-audit")
    marked = filter_audit.with_copies_marked(judged, "doc_id", "digest", "E").join(labels, "doc_id", "left")
    return filter_audit.audit(marked, "part", {name: F.col(name) for name in "ABCDE"},
                              {"good": F.col("good"), "toxic": F.col("toxic")})
