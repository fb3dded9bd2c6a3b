"""Feature jobs: vectoriser terms, TF-IDF vocabulary and weights, counts, bigrams, top terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postsift.functions.labels import remap_labels
from postsift.operators import features as FX
from postsift.sources.tables import read_posts, read_splits, read_stop_words

KEY = ("split", "line_no")
MAX_DF = 0.05


def _english(spark: SparkSession, data_dir: str) -> DataFrame:
    return FX.english_stop_words(read_stop_words(spark, data_dir))


def analyzed_posts(spark: SparkSession, data_dir: str, posts: DataFrame | None = None) -> DataFrame:
    """(split, line_no, ..., terms) for both splits, English stop words removed."""
    posts = posts if posts is not None else read_splits(spark, data_dir)
    return FX.analyze(posts, "text", KEY, _english(spark, data_dir))


def analyze_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyzed_posts(spark, data_dir).select(*KEY, "terms")


def _train_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_posts(spark, data_dir, "train").withColumn("split", F.lit("train"))
    return analyzed_posts(spark, data_dir, train)


def tfidf_vocabulary(spark: SparkSession, data_dir: str, max_df: float = MAX_DF) -> DataFrame:
    """Vocabulary of all training rows: term, df, kept (df <= max_df * n) and idf."""
    return FX.fit_idf(_train_docs(spark, data_dir), "terms", max_df).select("term", "df", "kept", "idf")


def tfidf_weights(spark: SparkSession, data_dir: str, max_df: float = MAX_DF) -> DataFrame:
    """L2-normalised TF-IDF weights of both splits over the training vocabulary."""
    docs = analyzed_posts(spark, data_dir).select(*KEY, "terms")
    vocab = FX.fit_idf(docs.where(F.col("split") == "train"), "terms", max_df)
    vectors = FX.tfidf_vectors(docs, KEY, "terms", vocab)
    return FX.explode_vectors(vectors, KEY)


def bag_of_words_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw term counts of both splits over every term of any training row."""
    docs = analyzed_posts(spark, data_dir).select(*KEY, "terms")
    vocab = FX.document_frequencies(docs.where(F.col("split") == "train"), "terms")
    return FX.term_count_rows(docs, KEY, "terms", vocab)


def char_bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character bigram counts of both splits over the training bigram vocabulary."""
    bigrams = FX.char_bigram_terms("text")
    # Counting first leaves each post with few rows for the vocabulary.
    train = FX.term_counts(read_posts(spark, data_dir, "train"), [], bigrams)
    vocab = train.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return FX.term_count_rows(read_splits(spark, data_dir), KEY, bigrams, vocab).withColumnRenamed("term", "bigram")


def top_terms_by_label(spark: SparkSession, data_dir: str, k: int = 20, max_df: float = MAX_DF) -> DataFrame:
    """Per training class, the k terms with the largest summed TF-IDF weight."""
    docs = _train_docs(spark, data_dir)
    vocab = FX.fit_idf(docs, "terms", max_df)
    labelled = docs.where(F.col("label").isNotNull()).select(*KEY, remap_labels("label").alias("label"), "terms")
    weights = FX.explode_vectors(FX.tfidf_vectors(labelled, (*KEY, "label"), "terms", vocab), ["label"])
    totals = weights.groupBy("label", "term").agg(F.sum("weight").alias("total_weight"))
    w = Window.partitionBy("label").orderBy(F.col("total_weight").desc(), F.col("term").asc())
    ranked = totals.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k)


# Reference SQL (DuckDB) for the jobs above.
_TERMS = (
    "list_filter(regexp_extract_all(lower(coalesce(text, '')), '[\\p{L}\\p{N}_]{2,}'), "
    "lambda t: NOT list_contains(sw.words, t))"
)
# The English stop list as a one-row relation, joined wherever _TERMS is used.
_SW = "(SELECT coalesce(list(word), []) AS words FROM stop_words WHERE lang = 'english') sw"
ANALYZE_WORDS_SQL = f"""
SELECT 'train' AS split, line_no, {_TERMS} AS terms FROM train_posts, {_SW}
UNION ALL SELECT 'test', line_no, {_TERMS} FROM test_posts, {_SW}
"""


def tfidf_vocabulary_sql(max_df: float = MAX_DF, train_filter: str = "TRUE") -> str:
    return f"""
WITH docs AS (SELECT line_no, {_TERMS} AS terms FROM train_posts, {_SW} WHERE {train_filter}),
     n AS (SELECT count(*) AS n FROM docs),
     dfs AS (SELECT term, count(*) AS df FROM (SELECT DISTINCT line_no, unnest(terms) AS term FROM docs) GROUP BY term)
SELECT term, df, df <= {max_df} * n AS kept, ln((1 + n) / (1 + df)) + 1 AS idf FROM dfs, n
"""


TFIDF_VOCABULARY_SQL = tfidf_vocabulary_sql()
TFIDF_WEIGHTS_SQL = f"""
WITH vocab AS (SELECT term, idf FROM ({TFIDF_VOCABULARY_SQL}) WHERE kept),
     docs AS ({ANALYZE_WORDS_SQL}),
     tf AS (SELECT split, line_no, term, count(*) AS c
            FROM (SELECT split, line_no, unnest(terms) AS term FROM docs) GROUP BY ALL),
     w AS (SELECT split, line_no, term, c * idf AS w FROM tf JOIN vocab USING (term))
SELECT split, line_no, term, w / sqrt(sum(w * w) OVER (PARTITION BY split, line_no)) AS weight FROM w
"""
BAG_OF_WORDS_COUNTS_SQL = f"""
WITH docs AS ({ANALYZE_WORDS_SQL}),
     vocab AS (SELECT DISTINCT unnest(terms) AS term FROM docs WHERE split = 'train')
SELECT split, line_no, term, count(*) AS count
FROM (SELECT split, line_no, unnest(terms) AS term FROM docs) JOIN vocab USING (term) GROUP BY ALL
"""
