"""Telling languages apart by cross-parsing.

For each language a suffix automaton holds every substring of a sample of its texts.  A
text is parsed greedily into the longest phrases that the automaton knows; the language
that needs the fewest phrases per letter wins.

The few transitions of each state are packed into shared arrays, so an automaton's size
depends on its sample and not on the alphabet, and numpy advances many stretches of text by
one letter at once.  A text is parsed whole, in stretches of STRETCH letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelspark.llm.words import pieces

STRETCH = 256
SLICE = 400
#: One slice in so many is kept from an automaton, to see how well it parses its own language.
CHECKED = 6
#: A text is foreign if it needs this many times the usual phrases, and so many deviations more.
FOREIGN_FACTOR, FOREIGN_DEVIATIONS = 1.6, 4.0


class Alphabet:
    """Codes of characters: 0 ends a stretch, 1 is any run of non-letters, 2 an unseen letter."""

    def __init__(self, letters: str):
        self.letters = letters
        self.size = 3 + len(letters)
        self._table: np.ndarray | None = None

    def table(self) -> np.ndarray:
        """Code of every code point; built once per process."""
        if self._table is None:
            code = {c: i + 3 for i, c in enumerate(self.letters)}
            points = map(chr, range(0x110000))
            self._table = np.fromiter(
                (code.get(c.lower(), 2) if c.isalpha() else 1 for c in points), np.int32, 0x110000
            )
        return self._table

    def codes(self, text: str) -> np.ndarray:
        found = self.table()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
        return found[np.concatenate([[True], (found[1:] != 1) | (found[:-1] != 1)])] if len(found) else found


@dataclass
class Automaton:
    """Transitions of a suffix automaton: that of `state` by `code` is at place[state] + code, if owned by it."""

    place: np.ndarray
    owner: np.ndarray
    target: np.ndarray
    start: np.ndarray  # where each code leads from the start

    def advance(self, state: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next states, and where a phrase ended because the state lacks the transition."""
        at = self.place[state] + codes
        ends = self.owner[at] != state
        return np.where(ends, self.start[codes], self.target[at]), ends


def packed(steps: list[dict[int, int]], n_codes: int) -> Automaton:
    """Lay the transitions of all states into one array, each state shifted to where its codes find room."""
    taken, place, lowest = bytearray(2 * n_codes), np.zeros(len(steps), np.int64), n_codes
    order = sorted(range(len(steps)), key=lambda state: -len(steps[state]))
    for state in order:
        codes, tries = list(steps[state]), 0
        at = lowest - min(codes, default=0)
        while any(taken[at + code] for code in codes):
            at, tries = at + 1, tries + 1
        if tries > 100:  # hardly any room is left below
            lowest = at
        if len(codes) == 1:
            lowest = at + codes[0]
        for code in codes:
            taken[at + code] = 1
        taken.extend(bytes(max(0, at + 3 * n_codes - len(taken))))
        place[state] = at
    owner, target = np.full(len(taken), -1, np.int32), np.zeros(len(taken), np.int32)
    for state, known in enumerate(steps):
        for code, to in known.items():
            owner[place[state] + code], target[place[state] + code] = state, to
    start = np.zeros(n_codes, np.int32)
    start[list(steps[0])] = list(steps[0].values())
    return Automaton(place, owner, target, start)


def suffix_automaton(codes: np.ndarray, n_codes: int) -> Automaton:
    """The automaton that knows every substring of `codes`."""
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in codes.tolist():
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and c not in steps[at]:
            steps[at][c] = new
            at = link[at]
        if at >= 0:
            to = steps[at][c]
            if length[at] + 1 == length[to]:
                link[new] = to
            else:
                copy = len(steps)
                steps.append(steps[to].copy())
                length.append(length[at] + 1)
                link.append(link[to])
                while at >= 0 and steps[at].get(c) == to:
                    steps[at][c] = copy
                    at = link[at]
                link[to] = link[new] = copy
        last = new
    return packed(steps, n_codes)


def phrases(codes: np.ndarray, borders: np.ndarray, automaton: Automaton) -> np.ndarray:
    """Number of phrases of each text; text i has the codes borders[i]:borders[i + 1]."""
    n = np.diff(borders)
    per_text = -(-n // STRETCH)
    text_of = np.repeat(np.arange(len(n)), per_text)
    nth = np.arange(len(text_of)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    begin = borders[text_of] + nth * STRETCH
    size = np.minimum(STRETCH, borders[text_of + 1] - begin)
    order = np.argsort(-size, kind="stable")
    begin, size, text_of = begin[order], size[order], text_of[order]
    state = np.zeros(len(begin), np.int32)
    count = np.ones(len(begin), np.int32)
    going = np.searchsorted(-size, -np.arange(1, STRETCH + 1), "right")
    for step, live in enumerate(going.tolist()):
        if not live:
            break
        state[:live], ends = automaton.advance(state[:live], codes[begin[:live] + step])
        count[:live] += ends
    return np.bincount(text_of, count, len(n))


#: Shares of a language's texts that are ranked apart before its sample is drawn.
SHARES = 16


@dataclass
class Languages:
    """An automaton per language, by name, and the phrases per letter that its texts usually need."""

    alphabet: Alphabet
    automata: dict[str, Automaton]
    usual: dict[str, float]


def learn(labelled: DataFrame, sample_slices: int) -> Languages:
    """Automata of all languages in (text, lang), from up to `sample_slices` slices of each.

    The slices have SLICE characters, begin at a hashed place, and come from the texts with
    the lowest hashes, so the sample is bounded and repeatable.  Copies of a text count once.
    A language with a single slice has no usual number of phrases.
    """
    place = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - SLICE, F.lit(1))) + 1
    slices = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select(
        "lang", F.xxhash64(F.lit(1), "text").alias("draw"), F.substring(F.col("text"), place.cast("int"), F.lit(SLICE)).alias("part")
    )
    # Ranked in shares first, so that a language with most of the texts isn't ranked by one task.
    sample = slices.distinct().withColumn("share", F.pmod("draw", F.lit(SHARES)))
    for group in (["lang", "share"], ["lang"]):
        ranks = F.row_number().over(Window.partitionBy(*group).orderBy("draw", "part"))
        sample = sample.withColumn("rank", ranks).where(F.col("rank") <= sample_slices)
    parts = sample.orderBy("lang", "rank").toPandas()
    alphabet = Alphabet("".join(sorted({c for part in parts["part"] for c in part.lower() if c.isalpha()})))
    languages = Languages(alphabet, {}, {})
    for lang, own in parts.groupby("lang")["part"]:
        codes = [np.append(alphabet.codes(part), 1) for part in own]
        n_checked = len(codes) // CHECKED
        learned, checked = codes[: len(codes) - n_checked], codes[len(codes) - n_checked :]
        automaton = languages.automata[lang] = suffix_automaton(np.concatenate(learned), alphabet.size)
        if checked:
            borders = np.concatenate([[0], np.cumsum([len(c) for c in checked])])
            letters = [np.count_nonzero(c > 1) for c in checked]
            languages.usual[lang] = float(np.median(phrases(np.concatenate(checked), borders, automaton) / np.maximum(letters, 1)))
    return languages


def identify(
    docs: DataFrame,
    labelled: DataFrame,
    columns: list[str] | None = None,
    sample_slices: int = 150,
    undetermined: str = "und",
) -> DataFrame:
    """Every row of `docs` with lang_pred, score and foreign, judged from its text alone.

    `labelled` has text and lang.  lang_pred is one of its languages, or `undetermined` for a
    null text, a text without letters, or if nothing is labelled; the score is then 0.
    Otherwise the score, 0 to 1, is the certainty: how far the best language is ahead of the
    next.  Of tied languages the first by name wins.  `foreign` is true for a text that needs
    clearly more phrases than texts of that language do, and so is in none that is labelled.

    `columns` names the columns to keep, by default all; none may be named like a result.
    Repeated rows are judged alike, and no rows give no rows.
    """
    languages = learn(labelled, sample_slices)
    langs = sorted(languages.automata)
    kept = docs.columns if columns is None else columns
    out = docs.select(*kept).schema.add("lang_pred", "string").add("score", "double").add("foreign", "boolean")
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet = shared.value.alphabet
        automata = [shared.value.automata[lang] for lang in langs]
        usual = np.array([shared.value.usual.get(lang, np.inf) for lang in langs])
        names = np.array([*langs, undetermined], object)
        for batch in batches:
            column = batch.column("text")
            best, score, foreign = np.full(len(column), len(langs)), np.zeros(len(column)), np.zeros(len(column), bool)
            for at, to, data, borders in pieces(column):
                whole = data.tobytes()
                codes = [alphabet.codes(whole[a:b].decode("utf-8", "replace")) for a, b in zip(borders, borders[1:])]
                ends = np.concatenate([[0], np.cumsum([len(c) for c in codes])])
                codes = np.concatenate([*codes, np.zeros(1, np.int32)])
                letters = np.add.reduceat(codes > 1, np.minimum(ends[:-1], len(codes) - 1)) * (np.diff(ends) > 0)
                if not automata:
                    continue
                need = np.array([phrases(codes, ends, automaton) for automaton in automata]) / np.maximum(letters, 1)
                order = np.sort(need, axis=0)
                lead = 1 - order[0] / np.maximum(order[1], 1e-9) if len(automata) > 1 else np.ones(to - at)
                best[at:to] = np.where(letters > 0, need.argmin(axis=0), len(langs))
                score[at:to] = np.where(letters > 0, np.clip(lead, 0, 1), 0)
                expected = usual[need.argmin(axis=0)] * np.maximum(letters, 1)
                most = FOREIGN_FACTOR * expected + FOREIGN_DEVIATIONS * np.sqrt(expected)
                foreign[at:to] = need.min(axis=0) * letters > most
            made = [pa.array(names[best], pa.string()), pa.array(score), pa.array(foreign)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *made], names=out.names)

    return docs.mapInArrow(predict, out)


def in_known_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The rows of `docs` whose text is in a language of `labelled`, with all their columns.

    Texts without letters, null ones included, are left out.  Nothing is kept if nothing is
    labelled.
    """
    found = identify(docs.select(F.struct("*").alias("document"), "text"), labelled, ["document"])
    return found.where("lang_pred <> 'und' AND NOT foreign").select("document.*")
