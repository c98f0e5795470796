"""Sentence scorers that run a pretrained model on the executors."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, pandas_udf

from rentlens.plans.sentiment import MOST_NEGATIVE, MOST_POSITIVE, Scorer

Predictor = Callable[[list[str]], Sequence[int]]

MAX_MODEL_BYTES = 1 << 30


def batch_scorer(load_predictor: Callable[[], Predictor]) -> Scorer:
    """Build a scorer that loads a Python model once per task and scores each batch's distinct sentences."""

    @pandas_udf("int")
    def score_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        predict = load_predictor()
        for sentences in batches:
            codes, unique_sentences = pd.factorize(sentences)
            yield pd.Series(np.asarray(predict(unique_sentences.tolist()))[codes])

    return lambda sentences: sentences.withColumn(
        "sentiment", score_batches("sentence")
    )


def onnx_scorer(
    spark: SparkSession, model_dir: str, max_tokens: int = 512, batch_size: int = 64
) -> Scorer:
    """Score with the neural classifier in a folder that holds `model.onnx` and `tokenizer.json`.

    The network takes `input_ids`, `attention_mask` and optionally `token_type_ids`, and gives
    five logits from very negative to very positive. A sentence of more than `max_tokens` is read
    in several windows, whose logits are added in proportion to their length. The executors need
    the packages onnxruntime and tokenizers.
    """
    model_broadcast = _broadcast_model_file(spark, f"{model_dir}/model.onnx")
    tokenizer_broadcast = _broadcast_model_file(spark, f"{model_dir}/tokenizer.json")
    num_classes = MOST_POSITIVE - MOST_NEGATIVE + 1
    encoding_attrs = {
        "input_ids": "ids",
        "attention_mask": "attention_mask",
        "token_type_ids": "type_ids",
    }

    def load_predictor() -> Predictor:
        from onnxruntime import InferenceSession, SessionOptions
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(tokenizer_broadcast.value)
        tokenizer.no_padding()
        tokenizer.enable_truncation(max_tokens)
        session_options = SessionOptions()
        session_options.intra_op_num_threads = 1
        session = InferenceSession(model_broadcast.value, session_options)

        def compute_weighted_logits(windows: Sequence) -> np.ndarray:
            lengths = np.array([len(window) for window in windows])
            for window in windows:
                window.pad(max(1, lengths.max()))
            inputs = {
                model_input.name: np.array(
                    [
                        getattr(window, encoding_attrs[model_input.name])
                        for window in windows
                    ]
                )
                for model_input in session.get_inputs()
            }
            return session.run(None, inputs)[0] * np.maximum(lengths, 1)[:, None]

        def predict(sentences: list[str]) -> np.ndarray:
            encoded = enumerate(tokenizer.encode_batch_fast(sentences))
            windows = [
                (row, window)
                for row, encoding in encoded
                for window in (encoding, *encoding.overflowing)
            ]
            windows.sort(key=lambda pair: len(pair[1]))
            logits = np.zeros((len(sentences), num_classes))
            for start in range(0, len(windows), batch_size):
                rows, batch_windows = zip(
                    *windows[start : start + batch_size], strict=True
                )
                np.add.at(logits, list(rows), compute_weighted_logits(batch_windows))
            return logits.argmax(axis=1) + MOST_NEGATIVE

        return predict

    return batch_scorer(load_predictor)


def _broadcast_model_file(spark: SparkSession, path: str) -> Broadcast:
    """Validate a model file's size and broadcast its contents to the executors."""
    files_within_limit = (
        spark.read.format("binaryFile")
        .load(path)
        .where(col("length") <= MAX_MODEL_BYTES)
    )
    if (file := files_within_limit.first()) is None:
        raise ValueError(f"{path} is empty or has more than {MAX_MODEL_BYTES} bytes")
    return spark.sparkContext.broadcast(bytes(file.content))
