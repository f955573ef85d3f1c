"""Find faults in conversations and repair them with the cheapest edits.

A good conversation is an optional system turn followed by pairs of a user and an
assistant turn. What a repair costs depends only on each turn's role and fault, so
a conversation is first reduced to its signature, one letter for each turn.
Signatures are merged from their ends into one automaton for all conversations: a
node stands for all that can follow a turn, and holds the cost to go and the first
edit of the best way on from each state of the grammar. Nodes are worked out once
each, last turns first; the audit of a conversation is read off along its path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronofeat.llm.frames import stored

BLANKS = " \t\n\x0b\f\r"
#: States of the grammar: nothing yet, after a system, a user and an assistant turn.
START, OPENED, ASKED, ANSWERED = range(4)
AFTER = {"s": OPENED, "u": ASKED, "a": ANSWERED}
NEEDED = ("u", "u", "a", "u")
ROLES = {"u": "user", "a": "assistant"}
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
#: Signature letter of a turn that has to go; the others are role initials, capital if the turn is cut off.
UNUSABLE = "x"
#: Largest table of audits, in characters, that is sent to every task.
SENT_AUDITS = 32_000_000


class Way(NamedTuple):
    """The best way on from one state: what it costs, the edits up to the next turn, and the state then."""

    cost: int
    edits: str
    state: int


def _with_inserts(ways: list[Way | None]) -> tuple[Way, ...]:
    """Let each state also insert the turn it needs first. Equal costs go to the smaller letter."""
    for _ in ways:  # no best way inserts more turns than there are states
        for state in range(len(ways)):
            then = ways[AFTER[NEEDED[state]]]
            if then is not None:
                inserted = Way(INSERT_COST + then.cost, "I" + then.edits, then.state)
                if ways[state] is None or inserted[:2] < ways[state][:2]:
                    ways[state] = inserted
    return tuple(ways)


END = _with_inserts([Way(0, "", START), None, None, Way(0, "", ANSWERED)])


@lru_cache(maxsize=None)  # cost differences are small, so there are few distinct nodes
def _node(letter: str, costs: tuple[int, ...]) -> tuple[Way, ...]:
    """The ways on from before a turn, given the costs to go after it."""
    ways: list[Way | None] = []
    for state, needed in enumerate(NEEDED):
        found = [Way(DELETE_COST + costs[state], "D", state)]
        if letter != UNUSABLE:
            role, extra = letter.lower(), TRUNCATED_COST if letter.isupper() else 0
            if role == needed or (role == "s" and state == START):
                found.append(Way(extra + costs[AFTER[role]], "K", AFTER[role]))
            found.append(Way(extra + REROLE_COST + costs[AFTER[needed]], "R", AFTER[needed]))
        ways.append(min(found))
    return _with_inserts(ways)


class SuffixAutomaton:
    """The path of one signature; signatures that end alike share its last nodes.

    Signatures come ordered by their reversed letters, so a node is left only
    when no later signature can need it.
    """

    def __init__(self) -> None:
        self.letters: list[str] = []  # from the end
        self.nodes: list[tuple[tuple[Way, ...], int]] = [(END, 0)]  # ways with costs above a base, and the base

    def audit(self, signature: str) -> tuple[int, str]:
        """Least cost of repairing a conversation with this signature, and the edits."""
        reverse, shared = signature[::-1], 0
        while shared < min(len(reverse), len(self.letters)) and reverse[shared] == self.letters[shared]:
            shared += 1
        del self.letters[shared:], self.nodes[shared + 1 :]
        for letter in reverse[shared:]:
            ways, base = self.nodes[-1]
            least = min(way.cost for way in ways)
            self.nodes.append((_node(letter, tuple(way.cost - least for way in ways)), base + least))
            self.letters.append(letter)
        edits, state = [], START
        for ways, _ in reversed(self.nodes):
            edits.append(ways[state].edits)
            state = ways[state].state
        ways, base = self.nodes[-1]
        return base + ways[START].cost, "".join(edits)


def _turns(turns: DataFrame) -> tuple[Column, Column, Column]:
    """Role, text (a blank for null) and a digest of both."""
    role, text = (F.coalesce(F.col(name), F.lit(" ")) for name in ("role", "text"))
    return role, text, F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256))


def turn_faults(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, digest, initial, fault) of each turn, without its text.

    ``fault`` is the first that holds: blank; duplicate, if role and text came
    earlier in the conversation; truncated, if the text's last character ends no
    sentence.
    """
    role, text, digest = _turns(turns)
    last = F.substring(F.rtrim(text, F.lit(BLANKS)), -1, 1)
    facts = turns.select("conv_id", "turn", digest.alias("digest"), F.substring(role, 1, 1).alias("initial"), last.alias("last"))
    again = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy("turn")) > 1
    fault = F.when(F.col("last") == "", "blank").when(F.col("again"), "duplicate").when(~F.col("last").isin(*".!?"), "truncated")
    return facts.withColumn("again", again).select("conv_id", "turn", "digest", "initial", fault.alias("fault"))


class _Signature:
    """What the turns of one conversation add up to."""

    def __init__(self, conversation) -> None:
        self.conversation = conversation
        self.letters: list[str] = []
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.distinct = 0
        self.initial = self.first = self.turn = None

    def add(self, turn: int | None, initial: str, fault: str | None) -> None:
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = initial
        if turn is not None and turn != self.turn:  # turns come in order, nulls first
            self.first = turn if self.first is None else self.first
            self.turn = turn
            self.distinct += 1
        if fault:
            self.faults[fault] += 1
        if fault in ("blank", "duplicate"):
            self.letters.append(UNUSABLE)
        else:
            letter = initial if initial in AFTER else "o"
            self.letters.append(letter.upper() if fault else letter)

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.turn - self.first + 1 - self.distinct
        return self.conversation, gaps, *self.faults.values(), self.illegal, "".join(self.letters)


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")
_COUNTS_SQL = ", ".join(f"{name} long" for name in COUNTS)


def _batch(rows: list[tuple], names: list[str], first_type: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True))
    return pa.RecordBatch.from_arrays([pa.array(columns[0], first_type), *map(pa.array, columns[1:])], names)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns come by conversation, in order; one may reach over many batches."""
    open_, names, id_type = None, ["conv_id", *COUNTS, "signature"], None
    for batch in batches:
        id_type, done = batch["conv_id"].type, []
        for conversation, *turn in zip(*(batch[name].to_pylist() for name in ("conv_id", "turn", "initial", "fault")), strict=True):
            if open_ is None or conversation != open_.conversation:
                if open_ is not None:
                    done.append(open_.row())
                open_ = _Signature(conversation)
            open_.add(*turn)
        if done:
            yield _batch(done, names, id_type)
    if open_ is not None:
        yield _batch([open_.row()], names, id_type)


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = SuffixAutomaton()
    for batch in batches:
        signatures = batch["signature"].to_pylist()
        if signatures:
            costs, audits = zip(*map(automaton.audit, signatures), strict=True)
            yield pa.RecordBatch.from_pydict({"signature": signatures, "cost": costs, "audit": audits})


def audited(turns: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit) of each conversation that has turns.

    ``gaps`` counts the turn numbers missing between the first and the last,
    ``illegal`` the neighbours whose roles cannot follow each other, and the
    others the turns with each fault. ``audit`` has a letter for each edit, in
    order: Keep, Rerole, Delete or Insert.
    """
    spark, ids = turns.sparkSession, turns.schema["conv_id"].dataType.simpleString()
    in_order = turn_faults(turns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "digest")
    signatures = stored(in_order.mapInArrow(_signatures, f"conv_id {ids}, {_COUNTS_SQL}, signature string"), "signatures")
    distinct = signatures.select("signature").distinct().withColumn("reversed", F.reverse("signature"))
    by_end = distinct.repartitionByRange("reversed").sortWithinPartitions("reversed").select("signature")
    audits = stored(by_end.mapInArrow(_audits, "signature string, cost long, audit string"), "audits")
    size = audits.agg(F.sum(F.length("signature") + F.length("audit") + 50)).first()[0] or 0
    joined = signatures.join(F.broadcast(audits) if size <= SENT_AUDITS else audits, "signature")
    return joined.select("conv_id", *COUNTS, "cost", "audit")


class _Repair:
    """Carries out the audit of one conversation as its turns pass."""

    def __init__(self, conversation, audit: str) -> None:
        self.conversation, self.audit, self.at, self.state = conversation, audit, 0, START

    def _inserts(self) -> Iterator[tuple[str, str, str]]:
        while self.audit[self.at : self.at + 1] == "I":
            yield self._put(ROLES[NEEDED[self.state]], "", "I")

    def _put(self, role: str, text: str, edit: str) -> tuple[str, str, str]:
        self.at += 1
        self.state = AFTER[role[0]]
        return role, text, edit

    def turn(self, role: str, text: str) -> Iterator[tuple[str, str, str]]:
        yield from self._inserts()
        edit = self.audit[self.at]
        if edit == "D":
            self.at += 1
        else:
            yield self._put(role if edit == "K" else ROLES[NEEDED[self.state]], text, edit)

    end = _inserts


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[tuple]]]:
    """Carry out audits batch by batch. Rows come by conversation, its report before its turns.

    Yields (report, conversation, role, text, edit) of each turn that is left, and
    after the last one of a conversation the same with None for its role.
    """
    open_, report, batch = None, None, None

    def ended() -> list[tuple]:
        return [(report, open_.conversation, *turn) for turn in [*open_.end(), (None, None, None)]]

    for batch in batches:
        done: list[tuple] = []
        for conversation, header, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "report", "role", "text")), strict=True):
            if header is not None:
                done += [] if open_ is None else ended()
                open_, report = _Repair(conversation, header["audit"]), header
            else:
                done += [(report, conversation, *turn) for turn in open_.turn(role, text)]
        yield batch, done
    if open_ is not None:
        yield batch, ended()


def _turns_left(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    place = 0
    for batch, edited in _edited(batches):
        rows = []
        for _, conversation, role, text, edit in edited:
            if role is None:
                place = 0
            else:
                rows.append((conversation, place, role, text, edit))
                place += 1
        if rows:
            yield _batch(rows, ["conv_id", "place", "role", "text", "edit"], batch["conv_id"].type)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Conversations are hashed turn by turn, so none is held whole."""
    digest, separator = hashlib.sha256(), ""
    for batch, edited in _edited(batches):
        reports, rows = [], []
        for report, conversation, role, text, _ in edited:
            if role is None:
                reports.append(report)
                rows.append((conversation, digest.hexdigest()))
                digest, separator = hashlib.sha256(), ""
            else:
                digest.update(f"{separator}{role}:{text}".encode())
                separator = "\n"
        if rows:
            done = _batch(rows, ["conv_id", "repaired_sha256"], batch["conv_id"].type)
            yield done.append_column("report", pa.array(reports, batch["report"].type))


def _with_reports(turns: DataFrame) -> DataFrame:
    """Turns in order, each conversation's report before them. Only here do texts move."""
    role, text, digest = _turns(turns)
    reports = audited(turns).select("conv_id", F.struct(*COUNTS, "cost", "audit").alias("report"))
    rows = reports.unionByName(
        turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), digest.alias("digest")), allowMissingColumns=True
    )
    in_order = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("report").isNull(), "turn", "digest")
    return in_order.select("conv_id", "report", "role", "text")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Return the turns of the repaired conversations: conv_id, place (from 0), role, text and edit.

    ``turns`` has conv_id, turn, role and text. A conversation's turns are taken
    by ``turn``, nulls first; those with the same number in an order that depends
    on their content alone. Null roles and texts count as one blank. Blank turns
    and repeats are deleted, unsuitable roles changed, missing turns inserted
    without text, whatever costs least over the whole conversation. Other columns
    are dropped; conversations of which nothing is left have no rows.
    """
    ids = turns.schema["conv_id"].dataType.simpleString()
    return _with_reports(turns).mapInArrow(_turns_left, f"conv_id {ids}, place long, role string, text string, edit string")


def report_conversations(turns: DataFrame) -> DataFrame:
    """Return each conversation's faults and repair: the columns of ``audited`` and ``repaired_sha256``.

    The digest is that of the repaired turns as ``role:text``, joined by line breaks.
    """
    rows = _with_reports(turns)
    ids, report = rows.schema["conv_id"].dataType.simpleString(), rows.schema["report"].dataType.simpleString()
    found = rows.mapInArrow(_digests, f"conv_id {ids}, repaired_sha256 string, report {report}")
    return found.select("conv_id", "report.*", "repaired_sha256")
