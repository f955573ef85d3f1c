"""All conversations here are made up for the tests."""

import hashlib
import itertools
import re

from chronofeat.llm.dialogue_repair import SuffixAutomaton, repair_conversations, report_conversations

TURNS = "conv_id long, turn long, role string, text string, digest string"
GOOD = re.compile("(s?(ua)+)?")


def cheapest(signature):
    """Every way to edit a conversation with few inserted turns, tried out."""
    best = None
    for inserted in itertools.product(range(3), repeat=len(signature) + 1):
        if sum(inserted) > len(signature) + 2:
            continue
        for edits in itertools.product("DKR", repeat=len(signature)):
            for roles in itertools.product("ua", repeat=sum(inserted) + edits.count("R")):
                cost, result, audit, given = 3 * sum(inserted), "", "", iter(roles)
                for n, letter, edit in zip(inserted, signature + "-", (*edits, ""), strict=True):
                    result += "".join(next(given) for _ in range(n))
                    audit += "I" * n + edit
                    if edit and letter == "x" and edit != "D":
                        break
                    if edit:
                        cost += {"D": 4, "K": 0, "R": 3}[edit] + 3 * (edit != "D" and letter.isupper())
                        result += {"D": "", "K": letter.lower(), "R": next(given) if edit == "R" else ""}[edit]
                else:
                    if GOOD.fullmatch(result) and (best is None or (cost, audit) < best):
                        best = cost, audit
    return best


def test_audits_are_the_cheapest():
    signatures = {"".join(letters) for n in range(4) for letters in itertools.product("suaoxUA" if n < 3 else "uax", repeat=n)}
    automaton = SuffixAutomaton()
    for signature in sorted(signatures, key=lambda letters: letters[::-1]):
        assert automaton.audit(signature) == cheapest(signature), signature


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_repairs_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."),
        (1, 1, "user", "Hello there!"),
        (1, 2, "assistant", "Good day. \n"),
        (2, 5, "user", "One."),
        (2, 5, "user", "One."),
        (2, 6, "assistant", " \t"),
        (2, 9, "assistant", "Cut off in the mid"),
        (3, None, None, "No role."),
        (3, None, "assistant", None),
        (4, 0, "", ""),
        (5, None, "user", "Only."),
        (None, 1, "user", "No conversation?"),
        (6, 0, "user", "x" * 200_000),
    ]
    frame = spark.createDataFrame([(*row, "own") for row in rows], TURNS)
    got = {r["conv_id"]: tuple(r)[1:] for r in report_conversations(frame).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha256("system:Be kind.\nuser:Hello there!\nassistant:Good day. \n")),
        2: (2, 1, 1, 1, 2, 11, "KDDK", sha256("user:One.\nassistant:Cut off in the mid")),
        3: (0, 1, 0, 0, 1, 8, "DD", sha256("")),
        4: (0, 1, 0, 0, 0, 4, "D", sha256("")),
        5: (0, 0, 0, 0, 0, 3, "KI", sha256("user:Only.\nassistant:")),
        None: (0, 0, 0, 0, 0, 3, "KI", sha256("user:No conversation?\nassistant:")),
        6: (0, 0, 0, 1, 0, 4, "D", sha256("")),
    }
    turns = {(r["conv_id"], r["place"]): (r["role"], r["text"], r["edit"]) for r in repair_conversations(frame).collect()}
    assert turns == {
        (1, 0): ("system", "Be kind.", "K"),
        (1, 1): ("user", "Hello there!", "K"),
        (1, 2): ("assistant", "Good day. \n", "K"),
        (2, 0): ("user", "One.", "K"),
        (2, 1): ("assistant", "Cut off in the mid", "K"),
        (5, 0): ("user", "Only.", "K"),
        (5, 1): ("assistant", "", "I"),
        (None, 0): ("user", "No conversation?", "K"),
        (None, 1): ("assistant", "", "I"),
    }
    assert report_conversations(frame.limit(0)).count() == repair_conversations(frame.limit(0)).count() == 0


def test_one_conversation_over_many_batches(spark):
    frame = spark.range(50_000).selectExpr(
        "7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Turn ', id, '.') as text"
    )
    got = report_conversations(frame).collect()
    text = "\n".join(f"{'assistant' if n % 2 else 'user'}:Turn {n}." for n in range(50_000))
    assert [tuple(r) for r in got] == [(7, 0, 0, 0, 0, 0, 0, "K" * 50_000, sha256(text))]
