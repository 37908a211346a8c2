"""Token counts of texts under a SentencePiece model.

Counts are those of encoding each text as a whole. A huge text is encoded in
overlapping chunks, whose tokens carry their byte offsets, and the chunks are
spliced where both agree. A splice must be proven, not only seen: where a space
follows another character, no piece of the vocabulary reaches across, so the
tokens on either side can't depend on each other. If the overlap holds no such
point, it is widened, up to the whole text. A model whose pieces can reach
across a space, or that rewrites its input, offers no proven point; its texts
are always encoded whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkstone.llm.storage import prepare, utf8

MARK = "▁"  # how pieces write a space


def load(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, bool]:
    """The encoder, and whether a space always begins a new token in it."""
    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = map(encoder.id_to_piece, range(encoder.get_piece_size()))
    probe = " a  b\tc ﬁ "
    unchanged = encoder.normalize(probe) == (MARK + probe).replace(" ", MARK)
    return encoder, unchanged and not any(MARK in p.lstrip(MARK) for p in pieces)


def _starts(encoder: sentencepiece.SentencePieceProcessor, text: bytes, at: int) -> list[int]:
    """Where each token of a chunk begins, as an offset within the whole text."""
    return [at + p.begin for p in encoder.encode(text.decode(), return_type="proto").pieces]


def _character(text: bytes, at: int) -> int:
    """The first byte of the character that holds byte ``at``."""
    while 0 < at < len(text) and text[at] & 0xC0 == 0x80:
        at -= 1
    return at


def _stable(text: bytes, at: int) -> bool:
    return text[at : at + 1] == b" " and text[at - 1 : at] != b" " and text[max(0, at - 3) : at] != MARK.encode()


def count_in_chunks(encoder: sentencepiece.SentencePieceProcessor, text: bytes, chunk: int, overlap: int) -> int:
    """The number of tokens of ``text``, from overlapping chunks."""
    total, done = 0, 0  # tokens before byte ``done`` are counted
    begin, end = 0, _character(text, min(chunk, len(text)))
    left = _starts(encoder, text[:end], 0)
    while end < len(text):
        wide, splice = overlap, None
        while splice is None and wide < end - done:
            next_begin = _character(text, end - wide)
            next_end = _character(text, min(next_begin + max(chunk, 2 * wide), len(text)))
            right = _starts(encoder, text[next_begin:next_end], next_begin)
            shared = set(left).intersection(right)
            splice = max((p for p in shared if next_begin < p < end and p > done and _stable(text, p)), default=None)
            wide *= 2
        if splice is None:  # no stable point since ``done``: a longer chunk from there
            end = _character(text, min(end + max(chunk, end - done), len(text)))
            # The encoder puts a space before its input, so the one here is left out.
            begin = done + 1 if done else 0
            left = _starts(encoder, text[begin:end], begin)
            continue
        total += sum(done <= p < splice for p in left)
        done, begin, end, left = splice, next_begin, next_end, right
    return total + sum(p >= done for p in left)


def token_counts(
    docs: DataFrame,
    model_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    limit: int = 4096,
    chunk: int = 1 << 16,
    overlap: int = 1 << 10,
) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes``, ``n_tokens`` and
    ``over_limit``, whether it has more than ``limit`` tokens.

    Null texts count as empty, with no bytes and no tokens. Begin, end and other
    special tokens are not added, and their names within a text are plain text.
    Repeated rows come out as often as they came in. Other columns are not read.
    Texts over ``chunk`` bytes are encoded in chunks.
    """
    spark = prepare(docs.sparkSession)
    with open(model_path, "rb") as f:
        model = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("long")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, splits = load(model.value)
        for texts in batches:
            out, short = [0] * len(texts), []
            for i, text in enumerate(texts.to_pylist()):
                if splits and len(text) > chunk:
                    out[i] = count_in_chunks(encoder, text, chunk, overlap)
                else:
                    short.append((i, text.decode()))
            for (i, _), ids in zip(short, encoder.encode([t for _, t in short], num_threads=1)):
                out[i] = len(ids)
            yield pa.array(out, pa.int64())

    return docs.select(
        F.col(id_col),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        tokens(utf8(text_col)).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
