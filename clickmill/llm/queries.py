"""Queries that run each corpus operator on its full table, as functions of `(spark, data_dir)`.

Texts and token ids are reported as digests, which makes runs cheap to compare. Queries that can be
expressed in SQL are followed by the equivalent DuckDB statement.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.llm import stages
from clickmill.llm.embedding_dedup import embedding_groups
from clickmill.llm.jaccard_join import near_duplicate_groups
from clickmill.llm.line_dedup import drop_common_lines
from clickmill.llm.packing import pack
from clickmill.llm.page_text import extract_main_text
from clickmill.llm.phrase_dedup import remove_repeated_phrases
from clickmill.llm.suffix_dedup import remove_repeated_spans

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.read_table(spark, data_dir, "documents").select("doc_id", "text")


def phrase_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows that also occur in a document with a smaller id."""
    deduped_df = remove_repeated_phrases(_texts(spark, data_dir), width=13)
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


PHRASE_DEDUP_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL.format("text")} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
windows AS (
  SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead AS width FROM words
  WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
judged AS (
  SELECT *, width = 13 AND min(doc_id) OVER (PARTITION BY phrase) < doc_id AS repeats FROM windows),
marked AS (
  SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS goes
  FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM docs LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines of at least 20 characters that occur in at least 3 documents."""
    deduped_df = drop_common_lines(_texts(spark, data_dir), min_chars=20, min_docs=3)
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


LINE_DEDUP_SQL = f"""
WITH docs AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM docs),
keyed AS (
  SELECT *, {_LOWER_SQL.format("trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13))")} AS key
  FROM lines),
marked AS (
  SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER alike >= 3
            AND doc_id < max(doc_id) OVER alike AS goes
  FROM keyed WINDOW alike AS (PARTITION BY key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), ''))
         AS kept_sha256
FROM marked GROUP BY doc_id
"""


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each document's token chunks into 1024-token sequences and return their positions."""
    chunks_df = stages.standard_pieces(spark, _texts(spark, data_dir))
    return pack(chunks_df.drop("token_ids"), stages.SEQUENCE_TOKENS)


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.85 on 4-word shingles."""
    return near_duplicate_groups(_texts(spark, data_dir), width=4, threshold=0.85)


JACCARD_GROUPS_SQL = f"""
WITH RECURSIVE
docs AS (SELECT doc_id, {_WORDS_SQL.format(_LOWER_SQL.format("text"))} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
shingles AS (
  SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle FROM words
  WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
  QUALIFY count(*) OVER ahead = 4 OR place = 1),
sizes AS (
  SELECT doc_id, count(shingle) AS size FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY 1),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
  SELECT a.doc_id AS a, b.doc_id AS b FROM sized a JOIN sized b USING (shingle)
  GROUP BY a.doc_id, b.doc_id, a.size, b.size
  HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
  SELECT doc_id, doc_id FROM docs UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, size AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, size
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained without the held-out labels."""
    docs = _texts(spark, data_dir)
    scored_df = stages.fit_quality_model(spark, docs, data_dir).score(docs)
    return scored_df.select(
        "doc_id", stages.is_held_out().alias("held_out"), "score", "predicted"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = stages.read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded text."""
    tokenizer = stages.standard_tokenizer(spark)
    return tokenizer.decode(tokenizer.encode(_texts(spark, data_dir))).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def span_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of at least 200 bytes that occur more than once in the corpus."""
    return remove_repeated_spans(_texts(spark, data_dir), min_bytes=200).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of same-label embeddings with cosine similarity >= 0.98."""
    return embedding_groups(
        stages.read_table(spark, data_dir, "embeddings"), threshold=0.98
    )


VECTOR_GROUPS_SQL = """
WITH RECURSIVE
usable AS MATERIALIZED (
  SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
  WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    AND len([x FOR x IN embedding IF x <> 0]) > 0),
links AS (
  SELECT a.vec_id AS a, b.vec_id AS b FROM usable a JOIN usable b USING (label)
  WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98),
reached(vec_id, other) AS (
  SELECT vec_id, vec_id FROM embeddings UNION SELECT vec_id, b FROM reached JOIN links ON other = a)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
       min(other) AS component_id, min(other) = vec_id AS kept
FROM reached GROUP BY vec_id
"""
