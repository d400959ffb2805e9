"""Queries that apply the corpus operators to the full tables in a data directory.

The ``*_SQL`` constants are brute-force reference implementations in DuckDB SQL.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm import (
    bpe,
    jaccard,
    language,
    line_dedup,
    mixing,
    scoring,
    search,
    sharding,
    warc,
)
from lanewise.llm.columns import to_utf8_bytes
from lanewise.sources.tables import table_path
from lanewise.sources.workspace import checkpoint, scratch_dir


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def _is_holdout(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == 2


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors of every 50th vector by fixed-point inner product."""
    vectors = (
        load(spark, data_dir, "embeddings")
        .filter("forall(embedding, x -> abs(double(x)) < double('inf'))")
        .selectExpr(
            "vec_id", "transform(embedding, x -> floor(256 * double(x))) as embedding"
        )
    )
    return search.top_k_search(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND c.vec_id <> q.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interleave sources by tempered weight in blocks of four and return document positions."""
    docs = load(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.mix_sources(
        docs, mixing.compute_tempered_weights(docs, block_rows=4), block_rows=4
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs = load(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _is_holdout(4).alias("held_out")
    )
    model = language.fit_language_model(docs.filter("not held_out"))
    return language.identify_languages(docs, model).drop("text", "lang")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line passages, keeping first occurrences, and list the removed spans."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    spans_expr = (
        "transform(removed_spans, span -> span.first_line || '-' || span.last_line)"
    )
    return line_dedup.remove_repeated_lines(docs).withColumn(
        "removed_spans", F.expr(f"array_join({spans_expr}, ',')")
    )


DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS number,
           trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), windows AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER down AS last_line,
           [content, lead(content) OVER down, lead(content, 2) OVER down] AS contents
    FROM lines WHERE content <> '' WINDOW down AS (PARTITION BY doc_id ORDER BY number)
), later AS (
    FROM windows WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first_line) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS number FROM later
), spans AS (
    SELECT doc_id, min(number) AS first_line, max(number) AS last_line, count(*) AS n
    FROM (SELECT *, number - rank() OVER (PARTITION BY doc_id ORDER BY number) AS run FROM covered)
    GROUP BY doc_id, run
), cuts AS (
    SELECT doc_id, sum(n) AS n,
           string_agg(first_line || '-' || last_line, ',' ORDER BY first_line) AS listed
    FROM spans GROUP BY doc_id
), kept AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY number) AS rest
    FROM lines ANTI JOIN covered USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, coalesce(rest, left(text, 0)) AS text, coalesce(listed, '') AS removed_spans,
       coalesce(n, 0)::BIGINT AS n_removed_lines
FROM documents LEFT JOIN kept USING (doc_id) LEFT JOIN cuts USING (doc_id)
"""


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    docs = load(spark, data_dir, "documents")
    return bpe.round_trip(docs, bpe.load_vocabulary()).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) as n_tokens",
        "sha2(array_join(cast(token_ids as array<string>), ','), 256) as ids_sha256",
        "sha2(decoded, 256) as decoded_sha256",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to deduplicated WARC archives, read them back and resolve revisit records."""
    archive_dir = scratch_dir(spark, "archives")
    warc.write_archives(
        warc.pages_to_captures(load(spark, data_dir, "pages")), archive_dir
    )
    records = warc.read_archives(spark, archive_dir).selectExpr(
        "page_id",
        "record_type",
        "digest",
        "bigint(length(payload)) as payload_bytes",
        "sha1(payload) as payload_digest",
    )
    resolved = warc.resolve_revisits(
        checkpoint(records), ["payload_bytes", "payload_digest"]
    )
    return resolved.selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original_page_id as refers_to",
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           if(strlen(payload) < 1000, page_id, max(page_id) OVER (PARTITION BY payload)) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(original = page_id, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM payloads
"""


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.8 on five-word shingles."""
    return jaccard.find_jaccard_components(load(spark, data_dir, "documents"))


NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) WHERE a <> b GROUP BY a, b
), links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 80 * (x.size + y.size - n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id,
       (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, size
"""


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards whose row counts differ by at most one."""
    docs = load(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(to_utf8_bytes("text")).cast("bigint") + 16).alias("size"),
        F.crc32(to_utf8_bytes("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return sharding.assign_shards(docs, 40).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out one of seven folds from training."""
    return scoring.score_documents(load(spark, data_dir, "documents"), ~_is_holdout(7))
