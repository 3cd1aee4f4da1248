"""Small made-up documents for the operator tests."""

import random

from pyspark.sql import types as T

DOCUMENTS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                          T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
                          T.StructField("n_chars", T.LongType())])
# names that the operators also use for columns of their own
CLASHING = ("key", "row", "n_words", "kept", "rank")


def words(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def frame(spark, texts, lang="en", source="s", parts=3):
    """Documents from texts or (id, text) pairs."""
    rows = [(t if isinstance(t, tuple) else (i, t)) for i, t in enumerate(texts)]
    full = [(i, t, lang, source, len(t or "")) for i, t in rows]
    return spark.createDataFrame(full, DOCUMENTS).repartition(parts)


def clashing(df):
    from pyspark.sql import functions as F
    for name in CLASHING:
        df = df.withColumn(name, F.lit("x"))
    return df


def overlapping(seed=1, docs=40):
    """Texts that share passages, copies, near copies, odd white space and odd rows."""
    rng = random.Random(seed)
    shared = [words(rng, 70) for _ in range(4)]
    out = []
    for i in range(docs):
        text = words(rng, rng.randrange(0, 120))
        for passage in rng.sample(shared, rng.randrange(0, 3)):
            at = rng.randrange(len(text) + 1)
            cut = rng.randrange(0, 15)
            text[at:at] = passage[cut:]
        out.append(rng.choice([" ", "\n", "\t "]).join(text))
    out += [out[3], out[3], " " + out[5] + "\x0b", None, "", " \n ", "é" * 30, "x " * 400, "x " * 400]
    return out
