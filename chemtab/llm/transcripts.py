"""Roles of the speakers in raw chat transcripts, and canonical turns.

Each line of a transcript is an observation of a hidden Markov model whose
states are the roles.  A line tells by its speaker marker ("User:", "[bot]"),
by how it ends and by how long it is; the weight of each sign and the order in
which roles follow each other are counted on labelled transcripts.  Viterbi
decoding then gives the likeliest roles, also for lines without a marker, and
the turns are rendered in one form.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A speaker marker: up to three words at the start of a line, then a sign that closes them.
MARKER = re.compile(r"^[ \t>*#\[<(|_-]{0,8}([^\W\d_]+(?: [\w]+){0,2})[ \t]*[\])|*_]*[:>\])|][*_]*[ \t]*")
# Different markers that a model remembers, the most frequent ones.
MARKERS = 2000
# A long conversation is decoded in stretches of so many messages, each seeing a few around it.
STRETCH, AROUND = 500, 20


def signs(line: str) -> tuple[str, str, str]:
    """What a line shows: its marker, how it ends, how long it is."""
    marker = MARKER.match(line)
    end = line.rstrip()[-1:]
    return ("marker " + (marker[1].lower() if marker and marker[0].strip() != marker[1] else ""),
            "end " + (end if end in "?!:." else ""), f"length {len(line).bit_length()}")


@dataclass
class RoleModel:
    """Log-probabilities: of a role after another (``-1``: at the start), and of signs under a role."""

    roles: list[str]
    follows: np.ndarray
    signs: dict[str, np.ndarray]
    unseen: np.ndarray


def train_roles(labelled: DataFrame) -> RoleModel:
    """Count signs and successions in ``labelled(conv_id, turn, role, text)``.

    Rows with a null role or text are left out.  Spark adds the counts up; only
    one number per role and sign, and per pair of roles, comes to the driver.
    The model knows the ``MARKERS`` most frequent pairs of a role and a sign;
    rarer markers count as ordinary text.
    """
    rows = labelled.where("role is not null and text is not null")

    def count(batches):
        found: Counter = Counter()
        for batch in batches:
            for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True):
                found.update((role, s) for s in signs(text.split("\n", 1)[0]))
        keys = list(found)
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in keys], pa.string()),
                                          pa.array([k[1] for k in keys], pa.string()),
                                          pa.array([found[k] for k in keys], pa.int64())], ["role", "sign", "n"])

    seen = rows.select("role", "text").mapInArrow(count, "role string, sign string, n long") \
        .groupBy("role", "sign").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "role", "sign") \
        .limit(MARKERS).collect()
    before = rows.select("conv_id", (F.col("turn") + 1).alias("turn"), F.col("role").alias("before"))
    pairs = rows.select("conv_id", "turn", "role").join(before, ["conv_id", "turn"], "left") \
        .groupBy("before", "role").count().collect()
    roles = sorted({r["role"] for r in seen}) or ["user"]
    at = {role: i for i, role in enumerate(roles)}
    follows = np.full((len(roles) + 1, len(roles)), 0.5)
    for r in pairs:
        if r["role"] in at:
            follows[at.get(r["before"], -1), at[r["role"]]] += r["count"]
    counts: dict[str, np.ndarray] = {}
    for r in seen:
        counts.setdefault(r["sign"], np.full(len(roles), 0.5))[at[r["role"]]] += r["n"]
    total = sum((c for s, c in counts.items() if s.startswith("end ")), np.ones(len(roles)))
    return RoleModel(roles, np.log(follows / follows.sum(axis=1, keepdims=True)),
                     {s: np.log(c / total) for s, c in counts.items()}, np.log(0.5 / total))


def _decode(model: RoleModel, lines: list[str], opens: list[bool], at_start: bool) -> list[int]:
    """Viterbi path over lines; inside a message without a marker, a role mostly stays."""
    n = len(model.roles)
    stay = np.full((n, n), math.log(0.02 / max(n - 1, 1)))
    np.fill_diagonal(stay, math.log(0.98))
    best = model.follows[-1] if at_start else np.zeros(n)
    back = []
    for i, line in enumerate(lines):
        shown = signs(line)
        if i:
            step = model.follows[:-1] if opens[i] or shown[0] in model.signs and shown[0] != "marker " else stay
            ways = best[:, None] + step
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0)
        if opens[i] or shown[0] != "marker ":
            best = best + sum(model.signs.get(s, model.unseen) for s in shown)
    path = [int(best.argmax())]
    for step in reversed(back):
        path.append(int(step[path[-1]]))
    return path[::-1]


def canonical_turns(messages: DataFrame, model: RoleModel) -> DataFrame:
    """Recover roles in ``messages(conv_id, turn, text)`` and render the turns.

    A message is one turn or a whole transcript; its lines get their roles
    from the model.  Returns one row per recovered turn: ``conv_id``, ``turn``,
    ``part`` (its place in the message), ``role``, ``content`` (without the
    speaker marker) and ``rendered``, ``<|role|>``, the content and ``<|end|>``.
    A null text counts as empty and makes one empty turn; messages with a null
    or equal ``turn`` are ordered by text, null turns first.  Conversations of
    more than ``STRETCH`` messages are decoded in stretches that see ``AROUND``
    messages on either side, so a role there may differ from that on the
    likeliest path through the whole conversation.
    """
    stretch = F.floor(F.coalesce("turn", F.lit(0)) / STRETCH)
    # A message near the edge of a stretch is also context for the next one.
    near = F.array_distinct(F.array(stretch, *(
        F.floor((F.coalesce("turn", F.lit(0)) + d) / STRETCH) for d in (-AROUND, AROUND))))
    spread = messages.select("conv_id", F.col("turn").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
                             stretch.alias("own"), F.explode(near).alias("stretch"))
    # Many messages with one number would meet in one task; equal ones are dealt out by text.
    spread = spread.withColumn("lot", F.when(F.col("turn").isNull(), F.pmod(F.xxhash64("text"), F.lit(64)))
                               .otherwise(F.lit(0)))

    def parse(table: pa.Table) -> pa.Table:
        rows = sorted(table.select(["turn", "text", "own", "stretch", "conv_id"]).to_pylist(),
                      key=lambda r: (r["turn"] is not None, r["turn"], r["text"]))
        lines, opens, owner = [], [], []
        for i, row in enumerate(rows):
            for j, line in enumerate(row["text"].split("\n")):
                lines.append(line)
                opens.append(j == 0)
                owner.append(i)
        path = _decode(model, lines, opens, rows[0]["own"] == 0)
        out = []
        for k, (line, i, role) in enumerate(zip(lines, owner, path, strict=True)):
            row, shown = rows[i], signs(line)[0]
            marked = shown != "marker " and shown in model.signs
            if row["own"] != row["stretch"]:
                continue
            if opens[k] or role != path[k - 1] or marked:
                part = 0 if opens[k] else out[-1][2] + 1
                out.append([row["conv_id"], row["turn"], part, model.roles[role], []])
            out[-1][4].append(line[MARKER.match(line).end():] if marked else line)
        texts = ["\n".join(r[4]) for r in out]
        return pa.table({"conv_id": pa.array([r[0] for r in out], pa.int64()),
                         "turn": pa.array([r[1] for r in out], pa.int64()),
                         "part": pa.array([r[2] for r in out], pa.int32()),
                         "role": pa.array([r[3] for r in out], pa.string()),
                         "content": pa.array(texts, pa.string()),
                         "rendered": pa.array([f"<|{r[3]}|>\n{t}<|end|>" for r, t in zip(out, texts, strict=True)],
                                              pa.string())})

    return spread.withColumn("conv_id", F.col("conv_id").cast("long")).groupBy("conv_id", "stretch", "lot") \
        .applyInArrow(parse, "conv_id long, turn long, part int, role string, content string, rendered string")
