r"""Conversations as token sequences with a loss mask, from separately encoded segments.

A turn is ``<role mark> role <text mark> text <end mark>``.  The marks are
reserved token ids beyond the vocabulary, spliced between the encoded segments,
so no text can produce them.  As text, the marks read ``### ``, ``: `` and
`` </turn>\n``; control strings inside a text are escaped with a backslash
before it is encoded, as is the backslash itself, so the formatted text can be
taken apart again too.  The loss mask is the running sum of +1 where an
assistant's text begins and -1 where it ends.

Every turn is encoded on its own, wherever its row lies.  Reading a conversation
back goes through its turns in order, one batch of rows at a time, so that a
conversation of any length needs the memory of a batch.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANKS = "byte_bpe_multi_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: What the marks read as in the formatted text, by their place after the vocabulary.
MARKS = ("### ", ": ", " </turn>\n")
CONTROL = re.compile(r"\\|###|</turn>|: ")
TRAINED_ROLE = "assistant"
TURN = "conv_id long, turn long, role string, text string, tokens array<int>, loss array<byte>"


@lru_cache(maxsize=1)
def _encoding(ranks: bytes):
    import tiktoken

    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=table, special_tokens={}), max(table.values()) + 1


def read_ranks(path: str | None = None) -> bytes:
    """The rank file at ``path``, by default the one for many languages in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        return file.read()


def escape(text: str) -> str:
    """``text`` with a backslash before every control string and backslash."""
    return CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_turns(turns: DataFrame, ranks: bytes) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with ``tokens`` and ``loss``, 1 where a token is trained on.

    Null roles and texts count as empty.  Rows may come in any order; ties and
    repeated rows are turns of their own.
    """
    shared = turns.sparkSession.sparkContext.broadcast(ranks)

    def assemble(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, first = _encoding(shared.value)
        for batch in batches:
            roles, texts = (["" if v is None else v for v in batch[c]] for c in ("role", "text"))
            segments = encoding.encode_ordinary_batch([escape(s) for pair in zip(roles, texts, strict=True) for s in pair], num_threads=1)
            tokens, loss = [], []
            for k, role in enumerate(roles):
                head, body = segments[2 * k], segments[2 * k + 1]
                row = np.array([first, *head, first + 1, *body, first + 2], dtype=np.int32)
                change = np.zeros(len(row) + 1, dtype=np.int8)
                if role == TRAINED_ROLE:
                    change[len(head) + 2] += 1
                    change[len(head) + 2 + len(body)] -= 1
                tokens.append(row)
                loss.append(np.cumsum(change[:-1], dtype=np.int8))
            yield batch[["conv_id", "turn"]].astype("Int64").assign(role=roles, text=texts, tokens=tokens, loss=loss)

    return turns.select("conv_id", "turn", "role", "text").mapInPandas(assemble, TURN)


def read_back(formatted: DataFrame, ranks: bytes) -> DataFrame:
    """What the tokens of every conversation say: its turns, its trained text and its length.

    conv_id, n_turns, turns_sha256 (role, line end, text, line end of each
    turn), loss_chars and loss_sha256 (all text under the mask), formatted_chars
    and n_tokens.  Turns go by number, then role and text.  Only ``tokens`` and
    ``loss`` are read; role and text just order turns of equal number.
    """
    shared = formatted.sparkSession.sparkContext.broadcast(ranks)
    order = ["conv_id", "turn", "role", "text"]

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, first = _encoding(shared.value)

        def written_as(ids: np.ndarray) -> str:
            return encoding.decode_bytes(ids.tolist()).decode("utf-8")

        known, state = None, None
        for batch in batches:
            done = []
            for conv, tokens, loss in zip(batch["conv_id"].astype("Int64"), batch["tokens"], batch["loss"], strict=True):
                conv = None if pd.isna(conv) else int(conv)
                if state is None or conv != known:
                    if state:
                        done.append(_result(known, state))
                    known, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
                marks = np.flatnonzero(tokens >= first)
                role, text = (written_as(tokens[a + 1 : b]) for a, b in pairwise(marks))
                trained = unescape(written_as(tokens[np.asarray(loss) == 1]))
                state[0] += 1
                state[1].update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                state[2] += len(trained)
                state[3].update(trained.encode())
                state[4] += sum(map(len, MARKS)) + len(role) + len(text)
                state[5] += len(tokens)
            if done:
                yield _frame(done)
        if state:
            yield _frame([_result(known, state)])

    sorted_turns = formatted.repartition("conv_id").sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order])
    return sorted_turns.select("conv_id", "tokens", "loss").mapInPandas(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_tokens long"
    )


def _result(conv: int | None, state: list) -> tuple:
    return conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4], state[5]


def _frame(rows: list[tuple]) -> pd.DataFrame:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_tokens"]
    return pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})
