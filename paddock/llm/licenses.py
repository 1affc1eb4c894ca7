"""License scan by template markup.

A template is license wording with two kinds of markup: text between
``<<beginOptional>>`` and ``<<endOptional>>`` may be missing, and
``<<var;match="...">>`` stands for replaceable wording. ``match`` is either
``.{m,n}``, any m to n words, or alternatives such as ``author|copyright holder``.
Each template becomes an automaton over words; a place in a text is accepted when
all mandatory wording stands there, word for word.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paddock.llm.texts import map_texts
from paddock.sources.readers import read_table

# Short notices whose places are counted.
NOTICES = {
    "mit": "under the MIT License",
    "apache-2": "Apache License, Version 2",
    "cc-by-nc": "CC BY-NC",
}

# What the BSD licenses have in common; holders' names are replaceable.
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: <<var;match=".{0,1}">>
    Redistributions of source code must retain the above copyright notice, this list of conditions
    and the following disclaimer. <<var;match=".{0,1}">> Redistributions in binary form must reproduce
    the above copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution."""
_BSD_DISCLAIMER = """This software is provided by <<var;match=".{1,12}">> "as is" and any express or implied
    warranties, including, but not limited to, the implied warranties of merchantability and fitness for
    a particular purpose are disclaimed. In no event shall <<var;match=".{1,12}">> be liable for any
    direct, indirect, incidental, special, exemplary, or consequential damages (including, but not limited
    to, procurement of substitute goods or services; loss of use, data, or profits; or business
    interruption) however caused and on any theory of liability, whether in contract, strict liability, or
    tort (including negligence or otherwise) arising in any way out of the use of this software, even if
    advised of the possibility of such damage"""

# Whole licenses, and the notices that longer licenses ask for, in template markup.
TEMPLATES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        <<beginOptional>>and associated documentation files<<endOptional>> (the "Software"), to deal in the
        Software without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
        Software is furnished to do so, subject to the following conditions: The above copyright notice and
        this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>> shall be included
        in all copies or substantial portions of the Software. The Software is provided "as is", without
        warranty of any kind, express or implied, including but not limited to the warranties of
        merchantability, fitness for a particular purpose and noninfringement. In no event shall
        <<var;match=".{1,12}">> be liable for any claim, damages or other liability, whether in an action of
        contract, tort or otherwise, arising from, out of or in connection with the Software or the use or
        other dealings in the Software""",
    "isc": """Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this
        software for any purpose with or without fee is hereby granted, provided that the above copyright
        notice and this permission notice appear in all copies. The software is provided "as is" and
        <<var;match=".{1,12}">> disclaims all warranties with regard to this software including all implied
        warranties of merchantability and fitness. In no event shall <<var;match=".{1,12}">> be liable for any
        special, direct, indirect, or consequential damages or any damages whatsoever resulting from loss of
        use, data or profits, whether in an action of contract, negligence or other tortious action, arising
        out of or in connection with the use or performance of this software""",
    "bsd-2": f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}",
    "bsd-3": f"""{_BSD_CONDITIONS} <<var;match=".{{0,1}}">> Neither the name of <<var;match=".{{1,12}}">> nor the
        names of <<var;match="its|the">> contributors may be used to endorse or promote products derived from
        this software without specific prior written permission. {_BSD_DISCLAIMER}""",
    "apache-2": """Licensed under the Apache License, Version 2<<beginOptional>>.0<<endOptional>>
        (the "License"); you may not use <<var;match="this file|this work">> except in compliance
        with the License""",
    "gpl-3": """GNU General Public License<<beginOptional>> as published by the Free Software
        Foundation<<endOptional>>, <<beginOptional>>either <<endOptional>>version 3""",
    "agpl-3": """GNU Affero General Public License<<beginOptional>> as published by the Free Software
        Foundation<<endOptional>>, <<beginOptional>>either <<endOptional>>version 3""",
    "lgpl-3": """GNU Lesser General Public License<<beginOptional>> as published by the Free Software
        Foundation<<endOptional>>, <<beginOptional>>either <<endOptional>>version 3""",
    "mpl-2": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
        of the MPL was not distributed with this file, You can obtain one at""",
}

_MARKUP = re.compile(r'<<beginOptional>>|<<endOptional>>|<<var;match="([^"]*)">>')
#: Lower-cases A-Z and turns every ASCII byte outside digits and letters into a space.
_WORD_BYTES = bytes(b | 0x20 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32
                    for b in range(256))


def words_of(text: str) -> list[bytes]:
    """Words of a text: runs of digits, letters and non-ASCII characters, A-Z lower-cased."""
    return text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


@dataclass(frozen=True)
class Automaton:
    """States are numbers; ``steps[s]`` maps a word to next states and ``None`` to
    those reached by any word. ``opening`` is the mandatory wording every match starts with."""

    steps: list[dict[bytes | None, set[int]]]
    final: int
    opening: bytes

    def match_end(self, words: list[bytes], at: int) -> int | None:
        """End of the shortest match starting at word ``at``."""
        states = {0}
        for i in range(at, len(words)):
            states = {n for s in states for key in (words[i], None) for n in self.steps[s].get(key, ())}
            if self.final in states:
                return i + 1
            if not states:
                break
        return None


def compile_template(template: str) -> Automaton:
    """The automaton of a template; raises ValueError for wrong markup or a
    template that doesn't start and end with mandatory wording."""
    empty: list[set[int]] = [set()]  # moves that read no word
    steps: list[dict[bytes | None, set[int]]] = [{}]

    def state() -> int:
        steps.append({})
        empty.append(set())
        return len(steps) - 1

    def read(words: list[bytes | None], start: int) -> int:
        for word in words:
            following = state()
            steps[start].setdefault(word, set()).add(following)
            start = following
        return start

    here, optional, at, opening, closing = 0, [], 0, None, False
    for found in [*_MARKUP.finditer(template), None]:
        plain = words_of(template[at:found.start() if found else None])
        if opening is None:
            opening = plain
        here = read(plain, here)
        closing = bool(plain) and not optional
        if found is None:
            break
        at = found.end()
        if found[0] == "<<beginOptional>>":
            optional.append(here)
        elif found[0] == "<<endOptional>>":
            if not optional:
                raise ValueError("an optional region ends that didn't begin")
            begin = optional.pop()
            join = state()
            empty[begin].add(join)
            empty[here].add(join)
            here = join
        elif counts := re.fullmatch(r"\.\{(\d+),(\d+)\}", found[1]):
            least, most = int(counts[1]), int(counts[2])
            here, join = read([None] * least, here), state()
            empty[here].add(join)
            for _ in range(most - least):
                here = read([None], here)
                empty[here].add(join)
            here = join
        else:
            join = state()
            for choice in found[1].split("|"):
                empty[read(words_of(choice), here)].add(join)
            here = join
    if optional or not opening or not closing:
        raise ValueError("a template starts and ends with mandatory wording and closes its regions")

    def reached(from_states: set[int]) -> set[int]:
        todo, seen = list(from_states), set(from_states)
        while todo:
            for n in empty[todo.pop()] - seen:
                seen.add(n)
                todo.append(n)
        return seen

    closed = [{word: reached(to) for word, to in s.items()} for s in steps]
    return Automaton(closed, here, b" " + b" ".join(opening[:4]) + b" ")


def license_places(words: list[bytes], automata: list[tuple[str, Automaton]]) -> list[tuple[str, int, int]]:
    """Label, first word and end of every accepted place, overlaps included."""
    line = b" ".join([b"", *words, b""])
    places = []
    for label, automaton in automata:
        at = line.find(automaton.opening)
        word, counted = 0, 0
        while at >= 0:
            word += line.count(b" ", counted, at)
            counted = at
            if (end := automaton.match_end(words, word)) is not None:
                places.append((label, word, end))
            at = line.find(automaton.opening, at + 1)
    return places


def scan_licenses(docs: DataFrame, notices: dict[str, str] = NOTICES,
                  templates: dict[str, str] = TEMPLATES,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """License wording in every text, one row per input row.

    ``n_base`` counts the places of ``notices``, ``first_word`` and ``last_word``
    are their smallest and largest start (null without any), ``base_labels`` their
    labels; ``labels`` adds those of ``templates``. ``score`` is the share of the
    text's words that stand inside accepted wording. A null or empty text has no
    words, no places, empty label lists and score 0.
    """
    fields = [T.StructField("n_words", T.LongType()), T.StructField("n_base", T.LongType()),
              T.StructField("first_word", T.LongType()), T.StructField("last_word", T.LongType()),
              T.StructField("base_labels", T.StringType()), T.StructField("labels", T.StringType()),
              T.StructField("score", T.DoubleType())]

    def build():
        short = [(label, compile_template(text)) for label, text in notices.items()]
        long = [(label, compile_template(text)) for label, text in templates.items()]

        def row(text: str | None) -> tuple:
            words = words_of(text or "")
            base = license_places(words, short)
            places = base + license_places(words, long)
            starts = [start for _, start, _ in base]
            covered = {i for _, start, end in places for i in range(start, end)}
            return (len(words), len(base), min(starts, default=None), max(starts, default=None),
                    ",".join(sorted({p[0] for p in base})), ",".join(sorted({p[0] for p in places})),
                    len(covered) / len(words) if words else 0.0)

        return lambda texts: list(zip(*map(row, texts.to_pylist()), strict=True))

    return map_texts(docs, fields, build, id_column, text_column)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices and texts found in every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
