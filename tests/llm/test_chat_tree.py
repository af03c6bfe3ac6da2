import hashlib
import os

import pytest

from lexirank.llm import chat_tree
from lexirank.llm.tables import saved

SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _packed(spark, rows, vocabulary):
    packed = chat_tree.pack_conversations(spark.createDataFrame(rows, SCHEMA), vocabulary)
    return packed._replace(turns=saved(packed.turns, "turns"))


def test_turns_are_shared_and_read_back(spark, vocabulary):
    # Made-up turns; some imitate the template's marks or name a special token.
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (2, 0, "user", "hi"), (2, 1, "assistant", "no \\h ### x: </turn>\n"),
            (3, 0, "user", "hi"), (4, 0, None, None), (5, 0, "user", "hi"), (5, 1, "assistant", "yes"), (5, 2, "user", "\u00e9\U0001f600 <|endoftext|>"),
            (6, 0, "user", "hi"), (6, 1, "assistant", "yes"), (None, 0, "assistant", "alone " * 3000), (None, 0, "assistant", "alone " * 3000)]
    packed = _packed(spark, rows, vocabulary)
    assert packed.turns.count() == 7
    expected = {}
    for conv_id, _, role, text in rows:
        expected.setdefault(conv_id, []).append((role or "", text or ""))
    read = chat_tree.read_conversations(packed, vocabulary)
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in read.collect()} == expected
    for r in chat_tree.summaries(read).collect():
        turns = expected[r.conv_id]
        loss = "".join(text for role, text in turns if role == "assistant")
        assert (r.n_turns, r.loss_chars, r.formatted_chars) == (len(turns), len(loss), sum(len(chat_tree.write_turn(*t)[0]) for t in turns))
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()


def test_a_turn_that_thousands_share_is_written_once(spark, vocabulary):
    # Made-up turns: 3,000 conversations with the same first two, and different or equal last ones.
    rows = [(i, t, role, text) for i in range(3000) for t, (role, text) in enumerate(
        [("system", "be kind"), ("user", "a number, please"), ("assistant", str(i % 2000))])]
    packed = _packed(spark, rows, vocabulary)
    turns = {bytes(r.node): r for r in packed.turns.collect()}
    assert len(turns) == 2002
    sequence = sorted(turns.values(), key=lambda r: r.start)
    assert sequence[0].start == 0 and all(a.end == b.start for a, b in zip(sequence, sequence[1:]))
    attends = {}
    for r in packed.conversations.collect():
        path = [turns[bytes(node)] for node in r.path]
        assert [t.position for t in path] == [sum(len(t.tokens) for t in path[:i]) for i in range(3)]
        attends[path[-1].start] = {t.start for t in path}
    for start, seen in attends.items():
        assert {t.start for t in sequence if t.start <= start < t.until} == seen
    assert chat_tree.read_conversations(packed, vocabulary).where("turns[2].text = string(conv_id % 2000)").count() == 3000


def test_no_conversations(spark, vocabulary):
    packed = _packed(spark, [], vocabulary)
    assert packed.turns.count() == chat_tree.read_conversations(packed, vocabulary).count() == 0


def test_no_text_imitates_a_mark(spark):
    # Made-up turns with headings that look like the template's marks.
    for text in ("#### Assistant: hi", "### x", "#" * 9 + " y", "a##", "</turn>", "\\### \\h", "#\\## "):
        for role in ("user", "### a: b"):
            written, begin, end = chat_tree.write_turn(role, text)
            assert written.count("### ") == written.count("</turn>") == 1 and "###" not in written[3:]
            assert chat_tree.read_turn(written) == (role, text) and chat_tree.unescape(written[begin:end]) == text
