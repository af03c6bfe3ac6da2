"""Pack conversations for training as prefix trees.

Conversations that begin with the same turns share them: a tree has the tokens of each
shared turn once.  Its turns stand in one sequence, depth first, so all that continues a
turn follows it without a gap.  Each turn says where that stretch ends, which is the interval
whose tokens attend to it, and at which position of its conversations it begins.  Training on
a tree equals training on its conversations.

A turn is written as ``### Role: text</turn>`` and a line end.  Texts can't imitate
the marks: backslashes, ``</turn>`` and every ``#`` before two more are escaped, so that no
run of three is left, and ``read_turn`` undoes it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import saved

_END = "</turn>\n"
_TURN = re.compile(r"### (.*?): (.*)</turn>\n", re.S)
_ESCAPED = {"\\": "\\\\", "#": "\\h", "</turn>": "\\l/turn>", ": ": "\\c "}
_PLAIN = {"\\": "\\", "h": "#", "l": "<", "c": ":"}

_ROWS_AT_ONCE = 256
#: Rows that a task may get for one shared turn when conversations are read back.
_SHARED_ROWS = 1000


class PackedConversations(NamedTuple):
    """``turns`` of all trees, and ``conversations`` as ``conv_id`` and ``path``, the ``node`` of each turn."""

    turns: DataFrame
    conversations: DataFrame


def _escape(text: str, marks: str) -> str:
    return re.sub(marks, lambda m: _ESCAPED[m[0]], text)


def write_turn(role: str, text: str) -> tuple[str, int, int]:
    """A formatted turn, and where its text begins and ends in it."""
    head = f"### {_escape(role, r'\\|#(?=##)|</turn>|: ')}: "
    body = _escape(text, r"\\|#(?=##)|</turn>")
    return head + body + _END, len(head), len(head) + len(body)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: _PLAIN[m[1]], text)


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    role, text = _TURN.fullmatch(formatted).groups()
    return unescape(role), unescape(text)


def _tokenizer(vocabulary: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
    return tokenizer


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
            yield batch.slice(start, _ROWS_AT_ONCE).to_pylist()


def _write_conversations(conversations: DataFrame, vocabulary: str, trained: str) -> DataFrame:
    """Add ``path``, ``starts`` (of each turn, and the end) and ``written`` turns to ``conv_id, turns``.

    A node's name is a digest of its turn and the name of the node before.
    """
    kind = conversations.schema["conv_id"]
    shared = conversations.sparkSession.sparkContext.broadcast(vocabulary)
    turn = pa.struct([("tokens", pa.list_(pa.int32())), ("loss_from", pa.int64()), ("loss_to", pa.int64())])

    def run(batches):
        tokenizer = _tokenizer(shared.value)

        def encode(text):
            return tokenizer.encode(text, add_special_tokens=False).ids

        for rows in _slices(batches):
            paths, starts, written = [], [], []
            for row in rows:
                node, path, at, turns = b"", [], [0], []
                for role, text in ((t["role"], t["text"]) for t in row["turns"]):
                    node = hashlib.blake2b(b"%d:%b%b%b" % (len(role), role.encode(), text.encode(), node), digest_size=16).digest()
                    formatted, begin, end = write_turn(role, text)
                    before, tokens = encode(formatted[:begin]), encode(formatted[begin:end])
                    loss = (len(before), len(before) + len(tokens)) if role == trained else (None, None)
                    tokens = before + tokens + encode(formatted[end:])
                    path.append(node)
                    at.append(at[-1] + len(tokens))
                    turns.append({"tokens": tokens, "loss_from": loss[0], "loss_to": loss[1]})
                paths.append(path)
                starts.append(at)
                written.append(turns)
            yield pa.RecordBatch.from_arrays(
                [pa.array([r["conv_id"] for r in rows], ids), pa.array(paths, pa.list_(pa.binary())),
                 pa.array(starts, pa.list_(pa.int64())), pa.array(written, pa.list_(turn))], ["conv_id", "path", "starts", "written"])

    ids = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind.dataType.simpleString()]
    return conversations.mapInArrow(
        run, f"conv_id {kind.dataType.simpleString()}, path array<binary>, starts array<long>, "
             "written array<struct<tokens:array<int>,loss_from:long,loss_to:long>>")


def pack_conversations(conversations: DataFrame, tokenizer_file: str, trained: str = "assistant") -> PackedConversations:
    """Put ``conversations(conv_id, turn, role, text)`` into prefix trees, one for each first turn.

    ``turns`` has each different turn of a tree once: ``tree`` and ``node`` name it, its ``tokens``
    stand from ``start`` to ``end`` of the tree's sequence, and those up to ``until`` attend to it.
    ``position`` is where it begins in its conversations.  ``loss_start`` and ``loss_end`` bound the
    text to train on, in turns of the role ``trained``; else they are null.  All of these count tokens.

    ``tokenizer_file`` is a byte-level vocabulary of the tokenizers library; it reads back exactly.
    Turns are taken in order of ``turn``, then role and text; repeated rows are repeated turns.  Null
    roles and texts count as empty.  Rows with a null conv_id, an integer or string, are one conversation.

    No task holds a tree: conversations are sorted by their paths, each writes the turns that none
    before it has, and only numbers are summed up over a tree.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = file.read()
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    written = saved(_write_conversations(whole, vocabulary, trained).withColumn("row", F.monotonically_increasing_id()), "chat_written")

    # Equal conversations are written once.  Ranks follow the order of paths, and so the depth-first order.
    different = written.groupBy(F.element_at("path", -1)).agg(F.min("row").alias("row")).select("row")
    ordered = written.join(different, "row", "left_semi").select("path", "starts", "written").orderBy("path")
    ordered = saved(ordered.withColumn("rank", F.monotonically_increasing_id()), "chat_ordered")

    # The turns that a conversation is the first to have are its last ones.
    nodes = (ordered.select("rank", F.posexplode("path").alias("depth", "node"))
             .groupBy("node").agg(F.min("rank").alias("rank"), F.max("rank").alias("last"), F.min("depth").alias("depth")))
    nodes = saved(nodes.select("rank", "last", "depth"), "chat_nodes")
    new = nodes.groupBy("rank").agg(F.min("depth").alias("depth"))
    sizes = ordered.select("rank", "path", "starts").join(new, "rank").select(
        "rank", F.col("path")[0].alias("tree"), F.col("starts")[F.col("depth")].alias("shared"), F.element_at("starts", -1).alias("all"),
        F.shiftright("rank", 33).alias("block"))  # the number of the partition in which the rank was given
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = sizes.groupBy("tree", "block").agg(F.sum(F.col("all") - F.col("shared")).alias("size")).select(
        "tree", "block", F.coalesce(F.sum("size").over(before.partitionBy("tree")), F.lit(0)).alias("offset"))
    upto = Window.partitionBy("tree", "block").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    places = saved(
        sizes.withColumn("stop", F.sum(F.col("all") - F.col("shared")).over(upto)).join(blocks, ["tree", "block"])
        .select("rank", "tree", (F.col("offset") + F.col("stop")).alias("stop"), "all"), "chat_places")

    until = nodes.join(places.select(F.col("rank").alias("last"), F.col("stop").alias("until")), "last")
    until = until.groupBy("rank").agg(F.collect_list(F.struct("depth", "until")).alias("new"))
    start = F.col("stop") - F.col("all") + F.col("position")
    turns = (
        ordered.join(places, "rank").join(until, "rank")
        .select("tree", "stop", "all", F.inline(F.transform("new", lambda n: F.struct(
            F.get("path", n["depth"]).alias("node"), F.get("starts", n["depth"]).alias("position"), n["until"].alias("until"),
            F.get("written", n["depth"]).alias("turn")))))
        .select("tree", "node", start.alias("start"), (start + F.size("turn.tokens")).alias("end"), "until", "position", "turn.tokens",
                (start + F.col("turn.loss_from")).alias("loss_start"), (start + F.col("turn.loss_to")).alias("loss_end"))
    )
    return PackedConversations(turns, written.select("conv_id", "path"))


def conversation_turns(packed: PackedConversations) -> DataFrame:
    """Each conversation's turns, taken from its tree: ``conv_id, turns`` with ``tokens, loss_from, loss_to`` in order.

    Turns that many conversations share are dealt to several tasks.
    """
    steps = packed.conversations.select("conv_id", F.posexplode("path").alias("depth", "node"))
    counts = saved(steps.groupBy("node").agg(F.count(F.lit(1)).alias("n")), "chat_counts")
    # At most 1000 turns can have more than a thousandth of all rows.
    limit = max(_SHARED_ROWS, (counts.agg(F.sum("n")).first()[0] or 0) // 1000)
    often = F.broadcast(counts.where(F.col("n") > limit).select("node", F.ceil(F.col("n") / limit).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    steps = steps.join(often, "node", "left").withColumn("part", F.pmod(F.xxhash64("conv_id"), parts).cast("int")).drop("parts")
    turns = packed.turns.select("node", "tokens", (F.col("loss_start") - F.col("start")).alias("loss_from"),
                                (F.col("loss_end") - F.col("start")).alias("loss_to"))
    turns = turns.join(often, "node", "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("parts")
    return steps.join(turns, ["node", "part"]).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("depth", "tokens", "loss_from", "loss_to"))).alias("turns"))


def read_conversations(packed: PackedConversations, tokenizer_file: str) -> DataFrame:
    """Read the conversations back: ``conv_id``, ``turns`` with role and text, ``loss``, and ``formatted_chars``.

    ``loss`` is all text to train on, without escapes; ``formatted_chars`` the length of all formatted turns.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = packed.turns.sparkSession.sparkContext.broadcast(file.read())
    found = conversation_turns(packed)
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])

    def run(batches):
        tokenizer = _tokenizer(shared.value)

        def decode(tokens):
            return tokenizer.decode(tokens, skip_special_tokens=False)

        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
                part = batch.slice(start, _ROWS_AT_ONCE)
                turns, losses, chars = [], [], []
                for row in part.column("turns").to_pylist():
                    formatted = [decode(t["tokens"]) for t in row]
                    turns.append([dict(zip(("role", "text"), read_turn(t))) for t in formatted])
                    losses.append("".join(unescape(decode(t["tokens"][t["loss_from"]:t["loss_to"]])) for t in row if t["loss_from"] is not None))
                    chars.append(sum(map(len, formatted)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("conv_id"), pa.array(turns, pa.list_(turn)), pa.array(losses, pa.string()), pa.array(chars, pa.int64())],
                    ["conv_id", "turns", "loss", "formatted_chars"])

    kind = found.schema["conv_id"].dataType.simpleString()
    return found.mapInArrow(run, f"conv_id {kind}, turns array<struct<role:string,text:string>>, loss string, formatted_chars long")


def summaries(conversations: DataFrame) -> DataFrame:
    """Lengths and digests of conversations that were read back."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return conversations.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
