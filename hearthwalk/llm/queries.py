"""Queries that run the corpus operators with default settings, each taking (spark, data_dir).

``data_dir`` contains ``documents.parquet`` (doc_id, text, lang, source), ``labels.parquet``
(doc_id, quality) and ``embeddings.parquet`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    floor,
    get,
    lit,
    lower,
    lpad,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    zip_with,
)

from hearthwalk.llm import (
    language_id,
    neighbors,
    packing,
    quality_classifier,
    quality_rules,
)
from hearthwalk.llm.byte_bpe import (
    BytePairVocabulary,
    audit_token_ids,
    encode_documents,
)
from hearthwalk.llm.mixing import Mixture, SizedCorpus, mix_sources
from hearthwalk.llm.secret_examples import starter_forest
from hearthwalk.llm.secret_scan import find_secrets
from hearthwalk.llm.simhash import near_duplicate_groups
from hearthwalk.llm.tokenizer import DocumentEncoder, vocabulary_path
from hearthwalk.llm.vectors import is_finite
from hearthwalk.llm.whitening import fit_whitening
from hearthwalk.sources.scratch import stage

VOCABULARY_FILE = "word_bpe_49k.json"
BYTE_PAIR_RANKS_FILE = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT = 0
SOURCE_WEIGHTS = (5, 2, 1)
NUM_NEIGHBORS = 20
QUERY_STRIDE = 20
WHITENED_COMPONENTS = 4
QUANTIZATION_STEPS = 256


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the Parquet table ``name``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials in the documents. Values are reported as hashes, never in plaintext."""
    findings = find_secrets(
        read_table(spark, data_dir, "documents"), starter_forest(spark)
    )
    digest = sha2("value", 256).alias("value_sha256")
    return findings.select("doc_id", "start", "length", "score", digest)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for every 20th embedding, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    query_vectors = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return neighbors.find_nearest_neighbors(vectors, query_vectors, NUM_NEIGHBORS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document metrics and check results against the corpus's language references."""
    docs = read_table(spark, data_dir, "documents")
    return quality_rules.assess_quality(
        docs, quality_rules.fit_language_references(docs)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier and score each document, holding out a third of the labels.

    ``predicted`` is 1 for scores >= 0.5, which includes every text if there is no training signal.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, folds=3)
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    network = quality_classifier.train_quality_network(docs, labels.filter(~held_out))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scores = quality_classifier.score_quality(docs, network)
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_with_defaults(read_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a reweighted corpus of the same size."""
    return reweight_sources(read_table(spark, data_dir, "documents")).usage()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents for validation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, folds=4)
    model = language_id.train_language_model(docs.filter(~held_out))
    languages = language_id.identify_languages(docs, model)
    return languages.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def byte_pair_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and checksums of its token ids and decoded text."""
    vocabulary = BytePairVocabulary.read(vocabulary_path(BYTE_PAIR_RANKS_FILE))
    encoded = encode_documents(read_table(spark, data_dir, "documents"), vocabulary)
    return audit_token_ids(encoded, vocabulary)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first four whitened principal components of each finite embedding.

    Embeddings are quantized to integers by scaling and flooring. The fit uses the ``n`` distinct
    vectors so that duplicates do not bias the components. ``deviation`` is the squared distance
    from the mean multiplied by n^2. It is an exact integer, or null on 64-bit overflow.
    """
    vectors = read_table(spark, data_dir, "embeddings").filter(is_finite("embedding"))
    quantized_col = transform(
        "embedding", lambda x: floor(QUANTIZATION_STEPS * x.cast("double"))
    )
    quantized_vectors = vectors.select("vec_id", quantized_col.alias("embedding"))
    distinct_vectors = stage(quantized_vectors.select("embedding").distinct())
    whitening = fit_whitening(distinct_vectors, WHITENED_COMPONENTS)

    n = lit(whitening.rows).cast("bigint")
    training_vectors = distinct_vectors.filter(size("embedding") == len(whitening.mean))
    with_deviation = quantized_vectors.withColumn(
        "deviation", _scaled_deviation(training_vectors, n)
    )
    components = posexplode(whitening.apply("embedding")).alias("axis", "whitened")
    return with_deviation.select("vec_id", "deviation", components).select(
        "vec_id",
        (col("axis") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        get(lit(whitening.explained).cast("array<double>"), "axis").alias("explained"),
        lit(whitening.identity_error).alias("identity_error"),
    )


def pack_with_defaults(
    docs: DataFrame, vocabulary_dir: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Pack ``docs`` using the default vocabulary and sequence length."""
    encoder = DocumentEncoder(
        vocabulary_path(VOCABULARY_FILE, vocabulary_dir), END_OF_DOCUMENT
    )
    return packing.pack_documents(docs, encoder, with_ids=with_ids)


def reweight_sources(docs: DataFrame) -> Mixture:
    """Reweight ``docs`` by ``SOURCE_WEIGHTS``, using their total word count as the budget."""
    corpus = SizedCorpus(docs)
    return mix_sources(corpus, corpus.cyclic_weights(SOURCE_WEIGHTS), corpus.total_size)


def _in_fold(fold: int, folds: int) -> Column:
    """Return a predicate for rows in ``fold``. Rows with a null id are not in any fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _scaled_deviation(vectors: DataFrame, n: Column) -> Column:
    """Sum (n * x - S)^2 over an integer ``embedding``, where S is the sum of all ``n`` vectors."""
    sums = (
        vectors.select(posexplode("embedding"))
        .groupBy("pos")
        .agg(try_sum("col"))
        .collect()
    )
    totals = lit([total for _, total in sorted(sums)]).cast("array<bigint>")
    deviations = zip_with(
        "embedding", totals, lambda x, s: try_subtract(try_multiply(n, x), s)
    )
    zero = lit(0).cast("bigint")
    return aggregate(deviations, zero, lambda acc, d: try_add(acc, try_multiply(d, d)))
