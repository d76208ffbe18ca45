"""Topic features: topic tokens, n-gram terms, vocabulary, TF-IDF, centroids.

Everything here is relational.  A review's terms live in a long table
``(id, term, value)``; the vocabulary is a ``(term, term_index, df)`` table;
a set of topic centroids is a ``(topic_cluster, term, weight)`` table.  Per
review work (regrouping tokens, counting terms, normalising vectors) groups
by the review id, so with input hash-partitioned on the id it runs without a
shuffle.  Document frequencies are partial + final aggregates, which keeps
very common terms cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plaudit.functions.labels import topic_label
from plaudit.functions.text import word_tokens
from plaudit.operators.ordering import ordered_positions
from plaudit.operators.resources import Resources
from plaudit.session import text_partitions

MIN_DF = 5          # a term must occur in at least this many reviews
MAX_DF_SHARE = 0.85  # ... and in at most this share of them
TOP_KEYWORDS = 10
MIN_TOKEN_CHARS = 3  # topic tokens are longer than two characters
MIN_TERM_CHARS = 2   # vectoriser ignores one-character tokens
TIE_DECIMALS = 12    # floating-point sums are compared at this precision


def topic_tokens(df: DataFrame, id_col: str, text_col: str, resources: Resources) -> DataFrame:
    """(id, tokens): word runs of the lower-cased text, longer than two
    characters, not stop words, each replaced by its lemma when known.

    The stop and length tests see the token before lemmatising.  Order and
    repeats are kept; a text with no token gives an empty array.
    """
    words = df.select(F.col(id_col), F.posexplode_outer(word_tokens(F.col(text_col))).alias("pos", "word"))
    # Flag rather than filter, so a review whose words are all dropped keeps
    # its (empty) row.
    stop = resources.stop_words.select(F.col("token").alias("word"), F.lit(True).alias("_stop"))
    lemmas = resources.lemmas.select(F.col("form").alias("word"), F.col("lemma"))
    words = words.join(stop, "word", "left").join(lemmas, "word", "left")
    keep = F.col("word").isNotNull() & (F.char_length("word") >= MIN_TOKEN_CHARS) & F.col("_stop").isNull()
    item = F.when(keep, F.struct(F.col("pos"), F.coalesce(F.col("lemma"), F.col("word")).alias("t")))
    grouped = words.groupBy(id_col).agg(F.sort_array(F.collect_list(item)).alias("_items"))
    return grouped.select(id_col, F.transform("_items", lambda x: x["t"]).alias("tokens"))


def with_topic_text(tokens: DataFrame) -> DataFrame:
    return tokens.withColumn("topic_text", F.array_join("tokens", " "))


def review_terms(tokens: DataFrame, id_col: str) -> DataFrame:
    """(id, terms): unigrams and adjacent bigrams of each token list.

    Tokens shorter than two characters are removed first, so bigrams may
    span removed words, as they may span stop words.
    """
    kept = F.filter("tokens", lambda t: F.char_length(t) >= MIN_TERM_CHARS)
    with_kept = tokens.select(id_col, kept.alias("_t"))
    n = F.size("_t")
    bigrams = F.when(n > 1, F.zip_with(F.slice("_t", 1, n - 1), F.slice("_t", 2, n - 1),
                                       lambda a, b: F.concat(a, F.lit(" "), b))) \
        .otherwise(F.array().cast("array<string>"))
    return with_kept.select(id_col, F.concat(F.col("_t"), bigrams).alias("terms"))


def ngram_counts(tokens: DataFrame, id_col: str) -> DataFrame:
    """(id, term, tf) for reviews with at least one token."""
    terms = review_terms(tokens.filter(F.size("tokens") > 0), id_col)
    return terms.select(id_col, F.explode("terms").alias("term")) \
        .groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf"))


def review_total(tokens: DataFrame) -> DataFrame:
    """One-row DataFrame with n, the number of reviews with a term."""
    has_term = F.exists("tokens", lambda t: F.char_length(t) >= MIN_TERM_CHARS)
    return tokens.filter(has_term).agg(F.count(F.lit(1)).alias("n"))


def vocabulary(counts: DataFrame, n_reviews: DataFrame, id_col: str,
               min_df: int = MIN_DF, max_df_share: float = MAX_DF_SHARE) -> DataFrame:
    """(term, term_index, df, n): terms in min_df..max_df_share*n reviews.

    ``n_reviews`` is the one-row count from ``review_total``; it enters as a
    scalar subquery.  Document frequencies are partial + final counts.
    term_index numbers the kept terms from 0 in code-point order, in
    parallel over range partitions of the vocabulary (see
    ``ordered_positions``), since bigrams make the vocabulary grow with the
    corpus.
    """
    n = n_reviews.select("n").scalar()
    df = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    kept = df.filter((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df_share) * n)) \
        .select("term", "df", n.cast("long").alias("n"))
    indexed = ordered_positions(kept, "term", text_partitions(counts.sparkSession), "term_index")
    return indexed.select("term", F.col("term_index").cast("int"), "df", "n")


def idf(vocab: DataFrame) -> DataFrame:
    """(term, idf) with smoothed idf = ln((1 + n) / (1 + df)) + 1."""
    return vocab.select("term", (F.log((F.col("n") + 1.0) / (F.col("df") + 1.0)) + 1.0).alias("idf"))


def tfidf(counts: DataFrame, vocab: DataFrame, id_col: str) -> DataFrame:
    """(id, term, weight): tf * idf over kept terms, unit length per review.

    Reviews without a kept term have no rows: they are zero vectors.
    """
    raw = counts.join(idf(vocab), "term", "inner") \
        .select(id_col, "term", (F.col("tf") * F.col("idf")).alias("raw"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(id_col)))
    return raw.select(id_col, "term", (F.col("raw") / norm).alias("weight"))


def centroids(weights: DataFrame, assignment: DataFrame, id_col: str) -> DataFrame:
    """(topic_cluster, term, weight): mean member vector of each cluster.

    ``assignment`` is (id, topic_cluster) for every member, zero vectors
    included, so they count in the cluster size.
    """
    sizes = assignment.groupBy("topic_cluster").agg(F.count(F.lit(1)).alias("_size"))
    sums = weights.join(assignment, id_col, "inner") \
        .groupBy("topic_cluster", "term").agg(F.sum("weight").alias("_sum"))
    return sums.join(sizes, "topic_cluster", "inner") \
        .select("topic_cluster", "term", (F.col("_sum") / F.col("_size")).alias("weight"))


def top_terms(centroid_weights: DataFrame, n: int = TOP_KEYWORDS) -> DataFrame:
    """(topic_cluster, rank, term, weight): the n heaviest positive terms.

    Ties break by term in code-point order; weights are compared at twelve
    decimals, so sums that differ only by floating-point summation order
    count as ties.  ``row_number() <= n`` lets Spark cut each cluster to n
    rows on the map side before shuffling.
    """
    order = Window.partitionBy("topic_cluster").orderBy(F.desc(F.round("weight", TIE_DECIMALS)),
                                                        F.asc("term"))
    ranked = centroid_weights.filter(F.col("weight") > 0) \
        .withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.filter(F.col("rank") <= n).select("topic_cluster", "rank", "term", "weight")


def keyword_lists(keywords: DataFrame) -> DataFrame:
    """(topic_cluster, keywords): the ranked terms as an array."""
    ordered = F.sort_array(F.collect_list(F.struct("rank", "term")))
    return keywords.groupBy("topic_cluster").agg(ordered.alias("_k")) \
        .select("topic_cluster", F.transform("_k", lambda x: x["term"]).alias("keywords"))


def topic_labels(keywords: DataFrame) -> DataFrame:
    """(topic_cluster, topic_label): 'Topic n: ' + keywords joined by ' | '."""
    lists = keyword_lists(keywords)
    return lists.select("topic_cluster",
                        topic_label(F.col("topic_cluster"), F.col("keywords")).alias("topic_label"))


def nearest_centroid(weights: DataFrame, reviews: DataFrame, centroid_weights: DataFrame,
                     id_col: str, clusters: DataFrame | None = None) -> DataFrame:
    """(id, topic_cluster, distance): the closest centroid of every review.

    Squared distance = |x|^2 + |c|^2 - 2 x.c.  Dot products come from a join
    on term, so only clusters sharing a term with the review are candidates;
    every other cluster has x.c = 0, and among those the one with the
    smallest |c|^2 (ties to the smaller id) is the only one that can win, so
    it is added as one extra candidate for every review.  Ties in distance
    go to the smaller cluster id.  ``reviews`` lists every id, including
    zero vectors.  ``clusters`` lists every cluster id; a cluster missing
    from ``centroid_weights`` has the zero vector as its centroid.
    """
    norms = centroid_weights.groupBy("topic_cluster") \
        .agg(F.sum(F.col("weight") * F.col("weight")).alias("_cc"))
    if clusters is not None:
        norms = clusters.select("topic_cluster").distinct().join(norms, "topic_cluster", "left") \
            .select("topic_cluster", F.coalesce(F.col("_cc"), F.lit(0.0)).alias("_cc"))
    review_norm = weights.groupBy(id_col).agg(F.sum(F.col("weight") * F.col("weight")).alias("_xx"))
    dots = weights.join(centroid_weights.withColumnRenamed("weight", "_cw"), "term", "inner") \
        .groupBy(id_col, "topic_cluster").agg(F.sum(F.col("weight") * F.col("_cw")).alias("_xc"))

    def candidate(score):
        # Compared on the rounded score, then the cluster id; the exact score rides along.
        return F.struct(F.round(score, TIE_DECIMALS).alias("_key"), F.col("topic_cluster"),
                        score.alias("_score"))
    # One row per cluster: broadcast, or all reviews would be dealt to a task per cluster.
    sharing = dots.join(F.broadcast(norms), "topic_cluster", "inner") \
        .select(id_col, candidate(F.col("_cc") - 2 * F.col("_xc")).alias("_c"))
    # The lightest centroid enters as one scalar subquery.
    fallback = norms.select(F.min(candidate(F.col("_cc"))).alias("_l")).select("_l").scalar()
    best_sharing = sharing.groupBy(id_col).agg(F.min("_c").alias("_b"))
    best = F.when(F.col("_b").isNull() | (fallback < F.col("_b")), fallback).otherwise(F.col("_b"))
    with_norm = reviews.select(id_col).join(best_sharing, id_col, "left") \
        .join(review_norm, id_col, "left").withColumn("_b", best)
    sq = F.coalesce(F.col("_xx"), F.lit(0.0)) + F.col("_b._score")
    return with_norm.select(id_col, F.col("_b.topic_cluster").alias("topic_cluster"),
                            F.sqrt(F.greatest(sq, F.lit(0.0))).alias("distance"))
