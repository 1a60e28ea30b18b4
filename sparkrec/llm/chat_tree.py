"""Chat formatting that stores shared first turns once.

Conversations that open with the same turns form a prefix tree.  Its turns are
written depth-first, each once, as token ids with three companions: position ids
that count along the path from the root, a loss mask over the assistants' texts,
and for every turn the intervals of its ancestors, which are all it may attend to
besides itself.  A tree is cut where it would outgrow one training sequence; only
the turns on the path at the cut are repeated.

The template marks a turn as ``<|role|>``, a line break, the text, ``<|end|>`` and
a line break.  Inside texts a ``<|`` gets a backslash after the ``<`` (and keeps
those it has), so texts never hold a control string and can be restored exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.bpe import coder

#: Characters of formatted text per tree; one longer conversation stands alone.
TREE_CHARS = 32_768
END = "<|end|>\n"
LEARNT_ROLE = "assistant"
TURN = re.compile(r"<\|([^|]*)\|>\n(.*?)<\|end\|>\n", re.DOTALL)

INTERVALS = "array<struct<start: int, end: int>>"
TREES = f"""ids binary, positions binary, loss binary,
    turns array<struct<start: int, end: int, parent: int, ancestors: {INTERVALS}>>,
    conversations array<struct<conv_id: bigint, last_turn: int>>"""


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def header(role: str) -> str:
    return f"<|{quote(role, safe=' ')}|>\n"


def parse(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    return [(unquote(role), unescape(text)) for role, text in TURN.findall(formatted)]


class _Tree:
    """Turns of one prefix tree in depth-first order."""

    def __init__(self) -> None:
        self.turns: list[tuple[int, str, str]] = []  # parent, role, text
        self.conversations: list[dict[str, int]] = []
        self.path: list[int] = []
        self.size = 0

    def shared(self, turns: list[tuple[str, str]]) -> int:
        """How many first turns the latest conversation has in common with this one."""
        n = 0
        while n < min(len(turns), len(self.path)) and self.turns[self.path[n]][1:] == turns[n]:
            n += 1
        return n

    def add(self, conv_id: int | None, turns: list[tuple[str, str]], shared: int) -> None:
        self.path = self.path[:shared]
        for role, text in turns[shared:]:
            self.turns.append((self.path[-1] if self.path else -1, role, text))
            self.path.append(len(self.turns) - 1)
        self.conversations.append({"conv_id": conv_id, "last_turn": self.path[-1] if self.path else -1})

    def row(self, encoder) -> dict:
        parts = [part for _, role, text in self.turns for part in (header(role), escape(text), END)]
        ids, lengths, _ = encoder.encode(pa.array(parts, pa.string()))
        learnt = [flag for _, role, _ in self.turns for flag in (False, role == LEARNT_ROLE, False)]
        ends = np.cumsum(lengths).reshape(-1, 3)[:, 2].tolist()
        turns, positions, depth_end = [], [], []
        for (parent, _, _), start, end in zip(self.turns, [0, *ends], ends):
            before = depth_end[parent] if parent >= 0 else 0
            ancestors = [dict(i) for i in turns[parent]["ancestors"]] if parent >= 0 else []
            if parent >= 0 and ancestors and ancestors[-1]["end"] == turns[parent]["start"]:
                ancestors[-1]["end"] = turns[parent]["end"]
            elif parent >= 0:
                ancestors.append({"start": turns[parent]["start"], "end": turns[parent]["end"]})
            positions.append(np.arange(before, before + end - start))
            depth_end.append(before + end - start)
            turns.append({"start": start, "end": end, "parent": parent, "ancestors": ancestors})
        return {
            "ids": ids.astype("<u4").tobytes(), "positions": np.concatenate([np.zeros(0), *positions]).astype("<u4").tobytes(),
            "loss": np.repeat(np.array(learnt, np.uint8), lengths).tobytes(), "turns": turns, "conversations": self.conversations,
        }


def format_conversations(turns: DataFrame, tokenizer_file: str, tree_chars: int = TREE_CHARS) -> DataFrame:
    """Format all conversations as prefix trees, one row per tree.

    ``turns`` has conv_id, turn, role and text; a conversation must fit in
    memory.  Null roles and texts count as empty, a null turn comes first, and
    rows that share a turn are all kept, ordered by role and text.  Columns:
    ids and positions (binary, little-endian unsigned 32-bit integers), loss (a
    byte per token), turns (token range, parent and ancestors' token ranges) and
    conversations (conv_id and last turn).  Other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, encoder = coder(tokenizer_file)
        tree = _Tree()
        for batch in batches:
            for conv_id, said in zip(batch.column("conv_id").to_pylist(), batch.column("said").to_pylist()):
                conversation = [(t["role"], t["text"]) for t in said]
                shared = tree.shared(conversation)
                more = 16 + sum(len(role) + len(text) + 16 for role, text in conversation[shared:])
                if tree.conversations and tree.size + more > tree_chars:
                    yield pa.RecordBatch.from_pylist([tree.row(encoder)], arrow_schema)
                    tree, shared = _Tree(), 0
                    more = 16 + sum(len(role) + len(text) + 16 for role, text in conversation)
                tree.add(conv_id, conversation, shared)
                tree.size += more
        if tree.conversations:
            yield pa.RecordBatch.from_pylist([tree.row(encoder)], arrow_schema)

    interval = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    arrow_schema = pa.schema([
        ("ids", pa.binary()), ("positions", pa.binary()), ("loss", pa.binary()),
        ("turns", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("parent", pa.int32()), ("ancestors", interval)]))),
        ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("last_turn", pa.int32())]))),
    ])
    turn = F.struct("turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    said = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("said"))
    # Equal first turns give equal first hashes, so sorting by them walks the tree depth-first.
    path = F.transform("said", lambda t: F.xxhash64(t["role"], t["text"]))
    return (
        said.select(F.col("conv_id").cast("bigint").alias("conv_id"), "said", path.alias("path"))
        .repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
        .select("conv_id", "said").mapInArrow(run, TREES)
    )


def read_conversations(trees: DataFrame, tokenizer_file: str) -> DataFrame:
    """Restore every conversation from the trees: conv_id, formatted text, turns and learnt texts.

    A conversation is what its last turn attends to, in order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, _ = coder(tokenizer_file)
        for batch in batches:
            for i in range(batch.num_rows):
                tree = batch.slice(i, 1).to_pylist()[0]
                ids, loss = np.frombuffer(tree["ids"], "<u4"), np.frombuffer(tree["loss"], np.uint8)
                rows = []
                for conversation in tree["conversations"]:
                    last = conversation["last_turn"]
                    seen = [*tree["turns"][last]["ancestors"], tree["turns"][last]] if last >= 0 else []
                    at = np.concatenate([np.zeros(0, np.int64), *(np.arange(r["start"], r["end"]) for r in seen)]).astype(np.int64)
                    formatted = own.decode(ids[at]).decode("utf-8")
                    edges = np.flatnonzero(np.diff(loss[at], prepend=0, append=0))
                    learnt = [unescape(own.decode(ids[at[a:b]]).decode("utf-8")) for a, b in zip(edges[::2], edges[1::2])]
                    said = [{"role": role, "text": text} for role, text in parse(formatted)]
                    rows.append({"conv_id": conversation["conv_id"], "formatted": formatted, "said": said, "learnt": learnt})
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([
        ("conv_id", pa.int64()), ("formatted", pa.string()),
        ("said", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("learnt", pa.list_(pa.string())),
    ])
    return trees.mapInArrow(run, "conv_id bigint, formatted string, said array<struct<role: string, text: string>>, learnt array<string>")


def conversation_digests(turns: DataFrame, tokenizer_file: str, folder: str) -> DataFrame:
    """Write the trees under ``folder``, read them back and report what each conversation holds."""
    format_conversations(turns, tokenizer_file).write.parquet(folder)
    restored = read_conversations(turns.sparkSession.read.parquet(folder), tokenizer_file)
    said = F.array_join(F.transform("said", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join("learnt", "")
    return restored.select(
        "conv_id", F.size("said").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(learnt).cast("bigint").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
