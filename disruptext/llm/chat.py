"""Chat formatting with any template, and where each turn and each trained text lies in the output.

A template is a black box that turns a list of messages into one string. Rendering one more turn at
a time and comparing consecutive outputs shows where every turn lies, without knowing the markup. A
template that changes what it wrote for earlier turns is detected the same way.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Message = dict[str, str]
Template = Callable[[list[Message]], str]

# Two private-use characters that stand in for a message's text to show where the template puts it.
PROBE = ""

RESULT = (
    "struct<formatted:string,rewrites_history:boolean,"
    "turns:array<struct<start:int,end:int,text_start:int,text_end:int,trained:boolean>>>"
)
_TURN = pa.struct([*((k, pa.int32()) for k in ("start", "end", "text_start", "text_end")), ("trained", pa.bool_())])
_RESULT = pa.struct([("formatted", pa.string()), ("rewrites_history", pa.bool_()), ("turns", pa.list_(_TURN))])

# Control strings of the marked template and what stands for them inside texts and roles.
ESCAPES = {"\\": "\\\\", "###": "\\h", "</turn>": "\\e", ":": "\\c"}


def escape(text: str, controls: Sequence[str] = ("\\", "###", "</turn>")) -> str:
    """The text without control strings; ``unescape`` restores it exactly."""
    return re.sub("|".join(map(re.escape, controls)), lambda m: ESCAPES[m[0]], text)


class MarkedTemplate:
    """Turns as "### role: text </turn>", one a line, with control strings in roles and texts escaped.

    A conversation is rendered again for each of its turns, so the output of all but the last message is remembered.
    """

    def __init__(self) -> None:
        self.earlier: list[Message] = []
        self.output = ""

    def __call__(self, messages: list[Message]) -> str:
        if messages[:-1][: len(self.earlier)] != self.earlier:
            self.earlier, self.output = [], ""
        for message in messages[len(self.earlier) : -1]:
            self.output += self.turn(message)
            self.earlier.append(message)
        return "".join([self.output, *map(self.turn, messages[-1:])])

    def turn(self, message: Message) -> str:
        return f"### {escape(message['role'], list(ESCAPES))}: {escape(message['text'])} </turn>\n"


marked_template = MarkedTemplate()


def unescape(column: Column) -> Column:
    """The original of a text or role that the marked template has escaped."""

    def restored(piece: Column) -> Column:
        for control, mark in list(ESCAPES.items())[1:]:
            piece = F.replace(piece, F.lit(mark), F.lit(control))
        return piece

    # between two escaped backslashes, every backslash begins one of the other marks
    return F.array_join(F.transform(F.split(column, r"\\\\", -1), restored), "\\")


def locate_turns(messages: list[Message], template: Template, trained: Sequence[str]) -> dict:
    """The rendered conversation and the place of every turn and its text in it."""
    done, turns = template([]), []
    for k, message in enumerate(messages):
        earlier = messages[:k]
        now, probed = template([*earlier, message]), template([*earlier, {**message, "text": PROBE}])
        if not (now.startswith(done) and probed.startswith(done)):
            return {"formatted": template(messages), "rewrites_history": True, "turns": None}
        head, _, tail = probed[len(done) :].partition(PROBE)
        start, end = len(done) + len(head), len(now) - len(tail)
        shown = PROBE in probed[len(done) :] and start <= end and now[len(done) : start] == head and now[end:] == tail
        turns.append({"start": len(done), "end": len(now), "text_start": start if shown else None,
                      "text_end": end if shown else None, "trained": shown and message["role"] in trained})
        done = now
    return {"formatted": done, "rewrites_history": False, "turns": turns}


def format_conversations(
    rows: DataFrame,
    template: Template = marked_template,
    trained: Sequence[str] = ("assistant",),
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row per conversation: its id, formatted, rewrites_history and turns.

    turns holds, for each turn in order, its place in the formatted string, the place of its text, and
    whether the text is trained on (its role is in ``trained``), all in code points with exclusive
    ends. If the template rewrites earlier turns, rewrites_history is true and turns is null. A text
    that the template drops or moves has no place and is not trained on.

    Turns are ordered by number, null first; equal numbers by role, then text; repeated rows are all
    kept. Null roles and texts are empty. Rows without a conversation id form one conversation.
    Each conversation is rendered once per turn, so the template sees it as it grows.
    """

    @F.arrow_udf(RESULT)
    def rendered(conversations: pa.Array) -> pa.Array:
        return pa.array([locate_turns(c, template, trained) for c in conversations.to_pylist()], _RESULT)

    message = F.struct(F.col(turn).alias("turn"), *(F.coalesce(F.col(c), F.lit("")).alias(a) for c, a in ((role, "role"), (text, "text"))))
    grouped = rows.groupBy(F.col(conversation).alias("_conversation")).agg(F.sort_array(F.collect_list(message)).alias("_messages"))
    out = grouped.select(F.col("_conversation").alias(conversation), rendered(F.transform("_messages", lambda m: F.struct(m["role"].alias("role"), m["text"].alias("text")))).alias("_out"))
    return out.select(conversation, "_out.*")


def marked_turns(formatted: DataFrame) -> DataFrame:
    """``formatted`` with the array column ``messages`` of role, text and trained, read back from the output.

    It reads what ``format_conversations`` made with the marked template.
    """

    def part(start: Column, end: Column) -> Column:
        return F.substring(F.col("formatted"), start + 1, end - start)

    def read(turn: Column) -> Column:
        role = F.regexp_extract(part(turn["start"], turn["text_start"]), r"(?s)^### ([^:]*): $", 1)
        return F.struct(unescape(role).alias("role"), unescape(part(turn["text_start"], turn["text_end"])).alias("text"), turn["trained"].alias("trained"))

    return formatted.withColumn("messages", F.transform("turns", read))
