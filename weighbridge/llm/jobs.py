"""Jobs that run each operator with production settings on a full table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    crc32,
    expr,
    format_string,
    length,
    lit,
    posexplode,
    sha2,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from weighbridge.llm import token_counts
from weighbridge.llm.bpe import ByteBpe
from weighbridge.llm.collocations import mine_collocations
from weighbridge.llm.columns import nested_literal, text_or_empty
from weighbridge.llm.decontamination import find_leaks
from weighbridge.llm.exact_duplicates import exact_duplicate_groups
from weighbridge.llm.licenses import scan_licenses
from weighbridge.llm.near_duplicates import near_duplicate_groups
from weighbridge.llm.neighbours import nearest_neighbours
from weighbridge.llm.pii import PiiModel
from weighbridge.llm.pii_candidates import CANDIDATE_GENERATORS, KINDS
from weighbridge.llm.pii_examples import (
    inject_synthetic_pii,
    generate_synthetic_examples,
)
from weighbridge.llm.quality import QualityModel
from weighbridge.llm.sharding import assign_shards
from weighbridge.llm.tables import held_out, read_table, training_labels
from weighbridge.llm.toxicity import ToxicityModel
from weighbridge.llm.whitening import on_grid, whiten
from weighbridge.sources.workspace import stage

TOXIC_FROM, GOOD_FROM = 0.7, 0.5


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the training labels and score every document."""
    docs = read_table(spark, data_dir, "documents")
    model = ToxicityModel.fit(docs, training_labels(spark, data_dir, "toxic"))
    return _predictions(docs, model.score("text"), TOXIC_FROM)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit quality rules on the training labels and score every document."""
    docs = read_table(spark, data_dir, "documents")
    model = QualityModel.fit(docs, training_labels(spark, data_dir, "quality"))
    return _predictions(docs, model.score("text"), GOOD_FROM)


def _predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents that contain at least half of a benchmark item, with the item and the matching passages."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 80% word bigram similarity, and flag the one to keep in each group."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=2
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests for verifying its token ids and decoded bytes."""
    round_trip = ByteBpe.from_file().round_trip("text").alias("trip")
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", round_trip)
        .select(
            "doc_id",
            expr("length(trip.packed_ids) div 4").alias("n_tokens"),
            sha2("trip.packed_ids", 256).alias("ids_sha256"),
            sha2("trip.decoded", 256).alias("decoded_sha256"),
        )
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licences detected by key phrase (``base``) or by licence notice.

    ``score`` is 1 for a key phrase match, otherwise the highest containment of a matching template, or 0 if none match.
    """
    return scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "bigint(array_min(phrases.word)) AS first_word",
        "bigint(array_max(phrases.word)) AS last_word",
        "array_join(array_sort(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(array_sort(array_union(phrases.label, matches.label)), ',') AS labels",
        "greatest(double(size(phrases) > 0), array_max(matches.containment)) AS score",
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents of each token length, and the tokens that a context limit of that length would keep."""
    histogram = token_counts.length_histogram(
        read_table(spark, data_dir, "documents"), ByteBpe.from_file()
    )
    return token_counts.suffix_sums(histogram).withColumn(
        "quantile", expr("(total_docs - docs_at_least + n_docs) / total_docs")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding, searching all embeddings."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"), k=20)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in every document, with counts and a digest of the spans flagged as certain (``base``)."""
    docs = read_table(spark, data_dir, "documents")
    detections = _fit_pii_model(docs).find(docs)
    kinds = [generator.kind for generator in CANDIDATE_GENERATORS if generator.certain]
    return detections.withColumn(
        "base", expr("filter(spans, span -> span.certain)")
    ).select(
        "doc_id",
        *(
            expr(
                f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in kinds
        ),
        sha2(_format_spans("base"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def personal_data_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure precision and recall per PII kind, using synthetic values injected into all held-out documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out_docs = docs.filter(held_out()).withColumn("doc_id", xxhash64("doc_id"))
    return _fit_pii_model(docs).evaluate(stage(inject_synthetic_pii(held_out_docs)))


def _fit_pii_model(docs: DataFrame) -> PiiModel:
    return PiiModel.fit(generate_synthetic_examples(docs.filter(~held_out())))


def _format_spans(spans_column: str) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, sorted by kind and then start."""

    def to_sortable_entry(span: Column) -> Column:
        return struct(
            array_position(lit(list(KINDS)), span["kind"]).alias("kind"),
            span["start"].alias("start"),
            format_string("%s:%d:%d", span["kind"], span["start"], span["end"]).alias(
                "entry"
            ),
        )

    return array_join(
        sort_array(transform(spans_column, to_sortable_entry))["entry"], ","
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Partition the documents into shards with equal row counts that can be pruned by language, source and size."""
    utf8 = text_or_empty("text").cast("binary")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (length(utf8).cast("bigint") + 8).alias("size"),
        crc32(utf8).alias("text_crc32"),
    )
    return assign_shards(stage(docs), ["lang", "source", "size"], shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case, and flag the highest id in each group to keep."""
    return exact_duplicate_groups(read_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize all embeddings to a 1/64 grid and whiten them to 16 components, with one row per vector and component.

    Each of the ``n`` distinct vectors counts once in the fit. ``deviation`` is null if it overflows a bigint.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    whitened, model, identity_error = whiten(
        embeddings.withColumn("embedding", on_grid("embedding", 64, 1_000_000)),
        components=16,
    )
    return whitened.select(
        "vec_id", "deviation", posexplode("whitened").alias("at", "whitened")
    ).select(
        "vec_id",
        (col("at") + 1).alias("component"),
        lit(model.mean.weight).cast("bigint").alias("n"),
        col("deviation").try_cast("bigint").alias("deviation"),
        "whitened",
        nested_literal(model.explained, "array<double>")[col("at")].alias("explained"),
        lit(identity_error).alias("identity_error"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each language's top 2,000 collocations of two to four words.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of its two parts, and ``n`` is the language's word count.
    """
    count_columns = (
        "count AS a",
        "first_count AS l",
        "rest_count AS r",
        "lang_words AS n",
    )
    collocations = mine_collocations(read_table(spark, data_dir, "documents"))
    return collocations.selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", *count_columns, "score"
    )
