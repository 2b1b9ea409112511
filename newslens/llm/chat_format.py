"""Turning raw chat transcripts into turns with roles.

Transcripts mark their speakers in many ways (``User:``, ``### Assistant``,
``[Anna]``, or only a blank line). A hidden Markov model reads one line after
another: its states are the role that speaks and whether a turn begins, and a
line shows what kind of speaker marker it has and whether a blank line stands
before it. The Viterbi path gives the roles, and the turns are then written in
one canonical form.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: Words that name a role; any other marker is a speaker's own name.
NAMES = {
    "system": "system instructions instruction context",
    "user": "user human customer question q me prompt",
    "assistant": "assistant ai bot answer a agent model",
}
_KIND = {name: kind for kind, names in enumerate(NAMES.values()) for name in names.split()}
#: Kinds of markers: the three roles, the first and second named speaker, further ones, none.
_FIRST_NAME, _NONE, _KINDS = 3, 6, 7
_MARKER = re.compile(r"\s*(?:[#*\[<(|]+\s*(?P<a>[^\W\d_][\w-]{0,24})\s*[\])>*|]*:?[*]*|(?P<b>[^\W\d_][\w-]{0,24})\s*:)(?:\s+|$)")
_STATES, _SIGNS = 2 * len(ROLES), 2 * _KINDS

_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def read_lines(text: str) -> tuple[list[str], list[int], np.ndarray]:
    """The lines, where each one's own text begins after its marker, and what the model sees of it."""
    lines, starts, signs, speakers, blank = text.split("\n"), [], [], {}, False
    for line in lines:
        found, kind = _MARKER.match(line), _NONE
        if found:
            name = (found["a"] or found["b"]).lower()
            kind = _KIND.get(name, -1)
            if kind < 0:
                kind = _FIRST_NAME + min(2, speakers.setdefault(name, len(speakers)))
        starts.append(found.end() if found else 0)
        signs.append(2 * kind + blank)
        blank = not line.strip()
    return lines, starts, np.array(signs)


@dataclass
class RoleModel:
    """Log-probabilities of the first state, of steps between states, and of signs in each state.

    State ``2 * role`` begins a turn of the role and ``2 * role + 1`` goes on with it.
    """

    first: np.ndarray
    step: np.ndarray
    sign: np.ndarray

    def states(self, signs: np.ndarray) -> np.ndarray:
        """The likeliest states (Viterbi)."""
        score, back = self.first + self.sign[:, signs[0]], np.zeros((len(signs), _STATES), np.int8)
        for at, sign in enumerate(signs[1:], 1):
            options = score[:, None] + self.step
            back[at] = options.argmax(0)
            score = options.max(0) + self.sign[:, sign]
        path = [int(score.argmax())]
        for row in back[:0:-1]:
            path.append(int(row[path[-1]]))
        return np.array(path[::-1])

    def turns(self, text: str | None) -> list[dict[str, str]]:
        """Roles and texts of the turns; a null or blank transcript has none."""
        if not text or not text.strip():
            return []
        lines, starts, signs = read_lines(text)
        found: list[tuple[str, list[str]]] = []
        for line, start, sign, state in zip(lines, starts, signs, self.states(signs).tolist()):
            if state % 2 == 0 or not found:
                found.append((ROLES[state // 2], [line[start:]] if sign // 2 != _NONE else [line]))
            else:
                found[-1][1].append(line)
        return [{"role": role, "text": "\n".join(own).strip()} for role, own in found]


def _log(counts: np.ndarray) -> np.ndarray:
    counts = counts + 0.1
    return np.log(counts / counts.sum(axis=-1, keepdims=True))


def train(transcripts: DataFrame) -> RoleModel:
    """The model from ``text`` and ``states``, the known state of each line; states count alike in every transcript.

    Steps that no transcript can take, such as going on with another role's turn, stay impossible.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, step, sign = np.zeros(_STATES, np.int64), np.zeros((_STATES, _STATES), np.int64), np.zeros((_STATES, _SIGNS), np.int64)
        for batch in batches:
            for text, states in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                signs = read_lines(text)[2]
                first[states[0]] += 1
                np.add.at(step, (states[:-1], states[1:]), 1)
                np.add.at(sign, (states, signs), 1)
        flat = np.concatenate([first, step.ravel(), sign.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], names=["cell", "n"])

    known = transcripts.where("text is not null and size(states) > 0").select("text", "states")
    cells = dict(known.mapInArrow(counted, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect())
    total = np.array([cells.get(i, 0) for i in range(_STATES * (1 + _STATES + _SIGNS))], float)
    first, step, sign = np.split(total, [_STATES, _STATES * (1 + _STATES)])
    step = _log(step.reshape(_STATES, _STATES))
    state = np.arange(_STATES)
    step[:, (state % 2 == 1)] = np.where(state[:, None] // 2 == state[None, state % 2 == 1] // 2, step[:, state % 2 == 1], -1e9)
    first = np.where(state % 2 == 0, _log(first), -1e9)
    return RoleModel(first, step, _log(sign.reshape(_STATES, _SIGNS)))


def canonical(turns: list[dict[str, str]]) -> str:
    """One text with a header line for each turn."""
    return "".join(f"<|{x['role']}|>\n{x['text']}\n<|end|>\n" for x in turns)


def format_chats(transcripts: DataFrame, model: RoleModel, id_col: str = "conv_id", text_col: str = "text") -> DataFrame:
    """Per transcript its ``turns`` (role and text), their number ``n_turns`` and the canonical ``chat``.

    A null or blank transcript has no turns and an empty chat. Repeated rows are treated alike.
    """

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [model.turns(x) for x in batch.column(1).to_pylist()]
            columns = [pa.array([len(x) for x in turns], pa.int32()), pa.array(turns, _TURNS), pa.array([canonical(x) for x in turns], pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[id_col, "n_turns", "turns", "chat"])

    schema = f"`{id_col}` long, n_turns int, turns array<struct<role: string, text: string>>, chat string"
    return transcripts.select(F.col(id_col).cast("long").alias(id_col), text_col).mapInArrow(formatted, schema)
