"""Review theme extraction with a latent Dirichlet allocation (LDA) topic model."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    max_by,
    posexplode,
    sort_array,
    struct,
    unwrap_udt,
)

from rentlens.functions.text import unicode_words
from rentlens.ml.lda import fit_lda, to_term_bags, infer_topic_distributions
from rentlens.ml.training import ModelStore
from rentlens.operators.partitions import repartition_small_scan
from rentlens.workspace import materialize

DIMENSIONS = 1 << 15
LABEL_WORDS = 8
SEED = 7
_NUM_ITERATIONS = 20


def compute_theme_distributions(
    reviews: DataFrame, store: ModelStore, num_themes: int = 6
) -> DataFrame:
    """Return the top `words` and the `share` of each `theme` for every reviewed property.

    All reviews with at least one word are used for training and weighted equally; the `reviews`
    column counts them. A property's shares sum to 1, and are uniform if it has no such reviews.
    The model and a `themes` report are saved to `store`.
    """
    documents = materialize(extract_review_terms(reviews))
    non_empty_docs = documents.where("size(terms) > 0")
    model = store.save(fit_theme_model(non_empty_docs, num_themes))
    labels = store.report("themes").replace(build_theme_labels(model, non_empty_docs))
    hashing_tf, lda_model = model.stages
    term_bags = to_term_bags(
        hashing_tf.transform(documents.where(isnotnull("property"))), "property"
    )
    mean_shares = array(*(avg(col("shares")[theme]) for theme in range(num_themes)))
    distributions = (
        infer_topic_distributions(lda_model, term_bags)
        .groupBy("property")
        .agg(count("shares").alias("reviews"), mean_shares.alias("means"))
        .select("property", "reviews", posexplode("means").alias("theme", "share"))
        .fillna({"share": 1 / num_themes})
    )
    # Safe to broadcast: one row per theme.
    labelled = distributions.join(broadcast(labels), "theme")
    return labelled.select("property", "theme", "words", "reviews", "share")


def extract_review_terms(reviews: DataFrame) -> DataFrame:
    """Tokenize each review into `terms`, removing stop words unless no terms would remain."""
    texts = repartition_small_scan(
        reviews.select("property", "content"), "property", "content"
    ).fillna("")
    tokenized = texts.select("property", unicode_words(col("content")).alias("words"))
    remover = StopWordsRemover(inputCol="words", outputCol="terms", caseSensitive=True)
    terms_expr = "if(size(terms) > 0, terms, words) AS terms"
    return remover.transform(tokenized).selectExpr("property", terms_expr)


def fit_theme_model(documents: DataFrame, num_themes: int) -> PipelineModel:
    """Fit LDA to the hashed `terms` of materialized documents, using full-batch iterations."""
    if documents.isEmpty():
        raise ValueError("no review has a word to find themes in")
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=DIMENSIONS
    )
    term_bags = to_term_bags(hashing_tf.transform(documents))
    return PipelineModel(
        [hashing_tf, fit_lda(term_bags, DIMENSIONS, num_themes, _NUM_ITERATIONS, SEED)]
    )


def build_theme_labels(model: PipelineModel, documents: DataFrame) -> DataFrame:
    """Label each `theme` with `words`: the most frequent word in each of its top hash buckets."""
    hashing_tf, lda_model = model.stages
    word_counts = (
        documents.select(explode("terms").alias("word")).groupBy("word").count()
    )
    hashed = hashing_tf.transform(word_counts.withColumn("terms", array("word")))
    most_frequent_word = max_by("word", struct("count", "word")).alias("word")
    vocabulary = hashed.groupBy(unwrap_udt("features").indices[0].alias("index")).agg(
        most_frequent_word
    )
    ranked_indices = posexplode("termIndices").alias("place", "index")
    top_terms = lda_model.describeTopics(LABEL_WORDS).select(
        col("topic").alias("theme"), ranked_indices
    )
    ranked_words = sort_array(collect_list(struct("place", "word"))).word
    words_by_theme = top_terms.join(vocabulary, "index", "left").groupBy("theme")
    return words_by_theme.agg(array_join(ranked_words, " ").alias("words"))
