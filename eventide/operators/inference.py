"""Text classifiers for spam and sentiment, trained and applied with Spark ML.

The default model is a hashed bag of words (lower-cased word unigrams and
bigrams), weighted by IDF, under logistic regression.  Featurising and
scoring are JVM-side Spark ML stages, so scoring is distributed and needs
no Python worker.  Any fitted ``pyspark.ml`` model whose output has a
``probability`` vector column can be passed instead.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXT = "_text"
LABEL = "_label"


def text_pipeline(num_features: int = 1 << 18, reg: float = 0.0, max_iter: int = 20) -> Pipeline:
    """Tokenize (Unicode words, lower case), hash unigrams and bigrams, IDF, logistic regression."""
    tok = RegexTokenizer(inputCol=TEXT, outputCol="_tok", pattern=r"(?U)\w+", gaps=False, toLowercase=True)
    bi = NGram(n=2, inputCol="_tok", outputCol="_bi")
    both = SQLTransformer(statement="SELECT *, concat(_tok, _bi) AS _terms FROM __THIS__")
    tf = HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=num_features)
    idf = IDF(inputCol="_tf", outputCol="_features", minDocFreq=1)
    lr = LogisticRegression(featuresCol="_features", labelCol=LABEL, maxIter=max_iter, regParam=reg,
                            probabilityCol="_prob", rawPredictionCol="_raw", predictionCol="_pred")
    return Pipeline(stages=[tok, bi, both, tf, idf, lr])


def fit_text_model(df: DataFrame, text: Column, label: Column, pipeline: Pipeline | None = None) -> PipelineModel:
    """Fit a classifier of ``label`` (0/1) from ``text``; null text is treated as empty."""
    train = df.select(F.coalesce(text, F.lit("")).alias(TEXT), label.cast("double").alias(LABEL))
    return (pipeline or text_pipeline()).fit(train)


def positive_probability(model: PipelineModel, df: DataFrame, text: Column) -> DataFrame:
    """``df`` with ``p_positive``: the model's probability of class 1 for ``text``."""
    scored = model.transform(df.withColumn(TEXT, F.coalesce(text, F.lit(""))))
    keep = [c for c in df.columns]
    return scored.select(*keep, vector_to_array(F.col("_prob"))[1].alias("p_positive"))


def hashed_embedding(df: DataFrame, text: Column, dim: int = 48, out: str = "embeddings") -> DataFrame:
    """Embed text as an L2-normalised hashed bag of words of ``dim`` components (``array<float>``).

    A deterministic text model with no fitted state: documents and queries
    embedded with the same ``dim`` live in the same space, so a query text
    can be searched against a collection built with it.  Text without words
    gives the zero vector, which collection ingest rejects.
    """
    from pyspark.ml.feature import Normalizer

    tok = RegexTokenizer(inputCol=TEXT, outputCol="_tok", pattern=r"(?U)\w+", gaps=False, toLowercase=True)
    tf = HashingTF(inputCol="_tok", outputCol="_tf", numFeatures=dim)
    norm = Normalizer(inputCol="_tf", outputCol="_unit", p=2.0)
    staged = df.withColumn(TEXT, F.coalesce(text, F.lit("")))
    vec = norm.transform(tf.transform(tok.transform(staged)))
    arr = vector_to_array(F.col("_unit"), "float32")
    zero = F.array_repeat(F.lit(0.0).cast("float"), dim)
    return vec.select(*df.columns, F.when(F.size(F.col("_tok")) > 0, arr).otherwise(zero).alias(out))
