"""Batch scoring of feedback with a pretrained transformer sentiment classifier.

Inference runs in Arrow batches on the executors through
``pyspark.ml.functions.predict_batch_udf``; each Python worker loads the
model once.  The model is a caller-supplied ONNX export with its
``tokenizer.json`` (or any ``make_predict_fn`` returning a function from an
array of texts to an array of logits).  Softmax, the positive-minus-negative
compound score and the label are ordinary Spark columns.  Rows whose batch
could not be scored -- the model is missing, fails to load or raises -- keep
the lexicon scores, and ``scorer`` tells which method produced each row.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions import text as X


def onnx_predict_fn(model_dir: str | None, max_length: int = 512) -> Callable[[], Callable]:
    """A ``make_predict_fn`` for an ONNX classifier in ``model_dir`` (model.onnx, tokenizer.json).

    Labels are assumed in the order negative, neutral, positive (or negative,
    positive for two-class models).  When the model cannot be loaded, the
    returned function yields NaN logits, which the caller treats as failure.
    """
    def make():
        try:
            import onnxruntime as ort
            from tokenizers import Tokenizer
            if not model_dir or not os.path.exists(os.path.join(model_dir, "model.onnx")):
                raise FileNotFoundError(model_dir)
            session = ort.InferenceSession(os.path.join(model_dir, "model.onnx"))
            tok = Tokenizer.from_file(os.path.join(model_dir, "tokenizer.json"))
            tok.enable_truncation(max_length)
            tok.enable_padding()
            names = {i.name for i in session.get_inputs()}
        except Exception:
            session = None

        def predict(texts: np.ndarray) -> np.ndarray:
            if session is None:
                return np.full((len(texts), 3), np.nan)
            try:
                enc = tok.encode_batch([str(t) for t in texts])
                feeds = {"input_ids": np.array([e.ids for e in enc], dtype=np.int64),
                         "attention_mask": np.array([e.attention_mask for e in enc], dtype=np.int64)}
                feeds = {k: v for k, v in feeds.items() if k in names}
                logits = session.run(None, feeds)[0].astype(np.float64)
                if logits.shape[1] == 2:
                    logits = np.column_stack([logits[:, 0], np.full(len(texts), -np.inf), logits[:, 1]])
                return logits
            except Exception:
                return np.full((len(texts), 3), np.nan)
        return predict
    return make


def transformer_sentiment(df: DataFrame, make_predict_fn: Callable, text_col: str = "processed_text",
                          batch_size: int = 16) -> DataFrame:
    """Add transformer scores where the model answered, lexicon scores elsewhere.

    Expects ``tokens`` and the lexicon score columns (see
    ``farebox.operators.feedback.score_sentiment``).  Empty texts score 0, 0, 1, 0.
    """
    udf = predict_batch_udf(make_predict_fn, return_type=T.ArrayType(T.DoubleType()),
                            batch_size=batch_size)
    scored = df.withColumn("_logits", F.when(F.length(text_col) > 0, udf(F.col(text_col))))
    ok = F.coalesce(F.col("_logits").isNotNull()
                    & F.forall("_logits", lambda v: v.isNotNull() & ~F.isnan(v)), F.lit(False))
    top = F.array_max(F.filter("_logits", lambda v: v > F.lit(float("-inf"))))
    exps = F.transform("_logits", lambda v: F.exp(v - top))
    total = F.aggregate(exps, F.lit(0.0), lambda a, v: a + v)
    probs = F.transform(exps, lambda v: v / total)
    neg, neu, pos = probs[0], probs[1], probs[2]
    empty = F.length(text_col) == 0
    out = scored.withColumns({
        "sentiment_positive": F.when(empty, 0.0).when(ok, pos).otherwise(F.col("sentiment_positive")),
        "sentiment_negative": F.when(empty, 0.0).when(ok, neg).otherwise(F.col("sentiment_negative")),
        "sentiment_neutral": F.when(empty, 1.0).when(ok, neu).otherwise(F.col("sentiment_neutral")),
        "scorer": F.when(ok & ~empty, F.lit("transformer")).otherwise(F.lit("lexicon")),
    })
    out = out.withColumn("sentiment_compound", F.when(F.col("scorer") == "transformer",
                                                      F.col("sentiment_positive") - F.col("sentiment_negative"))
                         .when(empty, 0.0).otherwise(F.col("sentiment_compound")))
    return out.withColumn("sentiment", X.sentiment_label("sentiment_compound")).drop("_logits")
