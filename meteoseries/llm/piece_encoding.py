"""SentencePiece encoding with deterministic BPE-dropout, and decoding.

Training on varied segmentations of the same text makes a model more robust. SentencePiece's own sampling
uses a random generator, so a retried task would produce different ids. Here each dropout decision is a hash
of the seed, the document id and the candidate merge, so it is independent of executor and processing order.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoseries.llm.batches import Columns, map_text_batches
from meteoseries.llm.documents import id_column, text_column
from meteoseries.llm.piece_model import PieceModel
from meteoseries.llm.vocabularies import read_vocabulary
from meteoseries.session import ship_code_with_tasks

DROPOUT = 0.1


def encode_pieces(
    docs: DataFrame, model_path: str, dropout: float = DROPOUT, seed: int = 0
) -> DataFrame:
    """Return each document's `doc_id`, piece `ids`, `n_tokens` and `lossless` (whether the text round-trips).

    `model_path` points to a BPE model. Each candidate merge is skipped with probability `dropout`; use
    a different `seed` for each epoch. Duplicate texts are segmented differently if their document ids differ,
    and identically if the ids are equal or both null. An empty text produces no piece ids.

    Without dropout the ids match SentencePiece's, except that a literal U+2581 is encoded with byte
    fallback. SentencePiece would turn it into a space.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")
    model_broadcast = _broadcast_model(docs.sparkSession, model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        model = cloudpickle.loads(model_broadcast.value)
        decode_ids = model.decoder()
        for batch in batches:
            texts = batch["text"].to_pylist()
            ids = model.encode(texts, batch["key"].to_numpy(), dropout)
            yield batch["doc_id"], ids, ids.value_lengths(), list(
                map(str.__eq__, decode_ids(ids), texts)
            )

    keyed_docs = docs.select(
        id_column(),
        text_column(),
        F.xxhash64(F.lit(seed).cast("long"), id_column()).alias("key"),
    )
    return map_text_batches(
        keyed_docs,
        encode,
        "doc_id long, ids array<int>, n_tokens long, lossless boolean",
        batch_bytes=1 << 18,
    )


def decode_pieces(encoded_docs: DataFrame, model_path: str) -> DataFrame:
    """Decode rows of `doc_id` and `ids` into `doc_id` and `text`.

    Null, control and out-of-vocabulary ids are skipped. Invalid UTF-8 bytes decode to U+FFFD.
    """
    model_broadcast = _broadcast_model(encoded_docs.sparkSession, model_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        decode_ids = cloudpickle.loads(model_broadcast.value).decoder()
        return ((batch["doc_id"], decode_ids(batch["ids"])) for batch in batches)

    ids = F.coalesce(F.col("ids").cast("array<long>"), F.array()).alias("ids")
    return map_text_batches(
        encoded_docs.select(id_column(), ids), decode, "doc_id long, text string", "ids"
    )


def _broadcast_model(spark: SparkSession, model_path: str) -> Broadcast:
    """Broadcast the model, pickled with its code so that executors don't need this package installed."""
    ship_code_with_tasks()
    return spark.sparkContext.broadcast(
        cloudpickle.dumps(PieceModel(read_vocabulary(model_path)))
    )
