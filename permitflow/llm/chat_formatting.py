"""Chat formatting: every branch of a tree of replies as one training conversation.

A message may have several replies, so a tree of messages holds as many
conversations as it has last messages. Each conversation is the path from the
first message down to one of them. Paths are found by self-joins that double their
reach each time: first the table of parents is joined with itself for the 2nd, 4th,
8th message above, then paths are filled in from the longest steps to the
shortest. A thread of a thousand messages takes ten joins each way, and only ids
travel until the texts are fetched.

Defined results: nulls are allowed everywhere; a null text or role counts as
empty. A message whose parent isn't there is a first message. Of messages with
the same id in a tree, the least by parent, score, role and text counts. Messages
that reply to each other in a circle have no first message, so paths
that lead there are left out. Equal scores are ranked by the last message's id.
An empty table gives no rows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from permitflow.llm.storage import stored

TURN = "struct<role: string, text: string>"
FORMATTED = "struct<text: string, loss: array<struct<start: int, end: int>>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Marks each turn with its role, and keeps control strings in texts from being read as marks.

    A control string in a text gets a backslash after its first character, and one
    that already has some there gets one more; taking one away restores the text.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    others: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")
    learnt: str = "assistant"  # the role whose texts the loss is taken over

    def __post_init__(self):
        controls = (self.start, self.end, *self.others)
        if any(c[0] in rest[1:] for c in controls for rest in controls) or "\\" in "".join(controls):
            raise ValueError("a control string's first character must not occur later in one, nor a backslash anywhere")

    @cached_property
    def _controls(self) -> tuple[re.Pattern, re.Pattern]:
        controls = (self.start, self.end, *self.others)
        first = "".join(sorted({re.escape(c[0]) for c in controls}))
        rest = "|".join(re.escape(c[1:]) for c in controls)
        return re.compile(rf"([{first}])(?=\\*(?:{rest}))"), re.compile(rf"([{first}])\\(?=\\*(?:{rest}))")

    def escaped(self, text: str) -> str:
        return self._controls[0].sub(r"\1\\", text)

    def unescaped(self, text: str) -> str:
        return self._controls[1].sub(r"\1", text)

    def format(self, turns) -> dict:
        """The turns as one text, and where the learnt texts lie in it."""
        parts, loss, at = [], [], 0
        for turn in turns:
            role, text = turn["role"] or "", self.escaped(turn["text"] or "")
            head = self.start + self.escaped(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
            parts += [head, text, self.end, "\n"]
            if role == self.learnt:
                loss.append({"start": at + len(head), "end": at + len(head) + len(text)})
            at += len(head) + len(text) + len(self.end) + 1
        return {"text": "".join(parts), "loss": loss}

    def read(self, text: str) -> list[dict]:
        """The turns that `format` made `text` of."""
        turns = []
        for turn in text.split(self.end + "\n")[:-1]:
            role, said = turn.removeprefix(self.start).split("\n", 1)
            role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], self.unescaped(role))
            turns.append({"role": role, "text": self.unescaped(said)})
        return turns

    def learnt_texts(self, formatted) -> list[str]:
        """The texts under the loss mask."""
        return [self.unescaped(formatted["text"][span["start"] : span["end"]]) for span in formatted["loss"]]


def reply_paths(links: DataFrame) -> DataFrame:
    """Every path from a last message up to the first: `tree`, `leaf`, `id`, and `up`, the steps from the leaf.

    `links` has `tree`, `id` and `parent`, each id once in a tree.
    """
    longest = links.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    steps = [links.filter("parent is not null").select("tree", "id", F.col("parent").alias("above"))]
    while 1 << (len(steps) - 1) < longest:
        step = steps[-1]
        beyond = step.select("tree", F.col("id").alias("above"), F.col("above").alias("beyond"))
        steps.append(stored(step.join(beyond, ["tree", "above"]).select("tree", "id", F.col("beyond").alias("above")), "reply-steps"))
    # No path has as many messages as the last step is long, unless it leads in a circle.
    endless = steps.pop().select("tree", "id")
    answered = links.select("tree", F.col("parent").alias("id"))
    leaves = links.join(answered, ["tree", "id"], "left_anti").join(endless, ["tree", "id"], "left_anti")
    paths = leaves.select("tree", F.col("id").alias("leaf"), "id", F.lit(0).alias("up"))
    for k in reversed(range(len(steps))):
        here = F.struct("id", "up")
        there = F.struct(F.col("above").alias("id"), (F.col("up") + (1 << k)).alias("up"))
        both = F.when(F.col("above").isNull(), F.array(here)).otherwise(F.array(here, there))
        paths = paths.join(steps[k], ["tree", "id"], "left").select("tree", "leaf", F.explode(both).alias("at")).select("tree", "leaf", "at.*")
    return paths


def ranked_paths(paths: DataFrame, links: DataFrame, best: int | None = None) -> DataFrame:
    """`tree`, `leaf`, `score` (the mean of the path's messages) and `rank` of each path, or of the `best` ones of a tree."""
    scores = paths.join(links.select("tree", "id", "score"), ["tree", "id"]).groupBy("tree", "leaf").agg(F.avg("score").alias("score"))
    order = Window.partitionBy("tree").orderBy(F.desc_nulls_last("score"), "leaf")
    ranked = scores.withColumn("rank", F.row_number().over(order))
    return ranked if best is None else ranked.filter(F.col("rank") <= best)


def chat_conversations(messages: DataFrame, template: ChatTemplate = ChatTemplate(), best: int | None = None) -> DataFrame:
    """One formatted conversation per branch: `tree`, `leaf`, `score`, `rank` and `chat` (its text and loss spans).

    `messages` has `tree`, `id`, `parent` (null for a first message), `score`, `role` and `text`.
    """
    least = F.min(F.struct("parent", "score")).alias("link")
    keyed = messages.filter("tree is not null and id is not null")
    links = stored(keyed.groupBy("tree", "id").agg(least).select("tree", "id", "link.*"), "reply-links")
    paths = stored(reply_paths(links), "reply-paths")
    chosen = stored(ranked_paths(paths, links, best), "reply-ranks")

    said = keyed.groupBy("tree", "id").agg(F.min(F.struct("parent", "score", "role", "text")).alias("said"))
    places = paths.join(chosen.select("tree", "leaf"), ["tree", "leaf"])
    turn = F.struct((-F.col("up")).alias("place"), "said.role", "said.text")
    turns = said.join(places, ["tree", "id"]).groupBy("tree", "leaf").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    to_chat = F.udf(template.format, FORMATTED, useArrow=True)
    return turns.select("tree", "leaf", to_chat("turns").alias("chat")).join(chosen, ["tree", "leaf"])


def read_back(chats: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Adds what can be read from `chat` alone: its `turns`, and `learnt`, the texts under the loss mask."""
    turns = F.udf(lambda chat: template.read(chat["text"]), f"array<{TURN}>", useArrow=True)
    learnt = F.udf(template.learnt_texts, "array<string>", useArrow=True)
    return chats.withColumns({"turns": turns("chat"), "learnt": learnt("chat")})
