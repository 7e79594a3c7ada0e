"""Detect licences by sentence matching, using only column expressions and no shuffle.

Sentences are normalised and mapped to the identifiers of known licence sentences, and the sequence of identifiers is
matched against ordered rules. See German et al., "A Sentence-Matching Method for Automatic License Identification of
Source Code Files" (2010).
"""

from __future__ import annotations

import operator
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm import licence_rules as known
from barlake.operators.columns import with_columns_evaluated_once, unique_column_name

COMMENT_MARKER = r"(?m)^[ \t]*+(?:[#*/;%-]++|rem\b|dnl\b)"
# A blank line, or terminal punctuation followed by whitespace, except in the abbreviation "v." for "version".
SENTENCE_END = r"[.!?](?<!\bv\.)\s|\n[ \t\r]*+\n"


def scan_licences(
    docs: DataFrame,
    rules: Sequence[known.LicenceRule] = known.RULES,
    patterns: Mapping[str, str] = known.SENTENCE_PATTERNS,
) -> DataFrame:
    """Scan each row's full `text` and add `sentence_ids`, `licences` and `category` columns.

    `sentence_ids` lists the legal sentences in order, `licences` lists the distinct SPDX identifiers found, and
    `category` is their most restrictive category. If no licence is found, it is "unrecognised" when some legal text
    matches no rule, and "none" otherwise, including for null or empty text. Non-legal sentences may appear between a
    rule's sentences, but an unknown legal one, such as an added clause, breaks the match. Duplicate rows are kept.
    """
    lowered_col = unique_column_name("lowered", docs)
    matches_col = unique_column_name("found", docs)
    df = with_columns_evaluated_once(
        docs.drop("sentence_ids", "licences"), **{lowered_col: F.lower("text")}
    )
    df = with_columns_evaluated_once(
        df, sentence_ids=_classify_sentences(F.col(lowered_col), patterns)
    )
    df = with_columns_evaluated_once(
        df, **{matches_col: _match_licences(F.col("sentence_ids"), rules)}
    )

    ranked_categories = [
        F.when(
            F.arrays_overlap(
                matches_col,
                _string_array_literal(
                    [rule.licence for rule in rules if rule.category == name]
                ),
            ),
            name,
        )
        for name in known.CATEGORIES
    ]
    has_non_neutral = (
        F.size(
            F.array_except(
                "sentence_ids", _string_array_literal(known.NEUTRAL_SENTENCES)
            )
        )
        > 0
    )
    category = F.coalesce(
        *ranked_categories, F.when(has_non_neutral, "unrecognised"), F.lit("none")
    )
    return df.withColumns({"licences": F.col(matches_col), "category": category}).drop(
        lowered_col, matches_col
    )


def _classify_sentences(lowered: Column, patterns: Mapping[str, str]) -> Column:
    def normalise(sentence: Column) -> Column:
        return F.trim(
            F.regexp_replace(
                F.replace(sentence, F.lit("licenc"), F.lit("licens")),
                r"[^\p{L}\p{N}]+",
                " ",
            )
        )

    def match_patterns(sentence: Column) -> Column:
        """Find all matching patterns. Several can match, as clauses without terminal punctuation are not split."""
        positions = [
            F.struct(
                F.regexp_instr(sentence, F.lit(rf"\b{pattern}\b")).alias("at"),
                F.lit(name).alias("id"),
            )
            for name, pattern in patterns.items()
        ]
        ids = F.sort_array(
            F.filter(F.array(*positions), lambda position: position["at"] > 0)
        )["id"]
        unknown = F.when(
            sentence.rlike(known.LEGAL_TEXT_PATTERN), known.UNKNOWN_SENTENCE
        )
        return F.struct(
            ids.alias("ids"), F.array_compact(F.array(unknown)).alias("otherwise")
        )

    def resolve_ids(match: Column) -> Column:
        return F.when(F.size(match["ids"]) > 0, match["ids"]).otherwise(
            match["otherwise"]
        )

    candidates = F.filter(
        F.split(F.regexp_replace(lowered, COMMENT_MARKER, ""), SENTENCE_END),
        _has_licence_keyword,
    )
    ids = F.flatten(
        F.transform(
            F.transform(F.transform(candidates, normalise), match_patterns), resolve_ids
        )
    )
    return F.when(_has_licence_keyword(lowered), ids).otherwise(
        _string_array_literal([])
    )


def _match_licences(sentence_ids: Column, rules: Sequence[known.LicenceRule]) -> Column:
    """Find licences by applying the rules in order, replacing each matching `<identifier>` run with `[licence]`."""
    sequence = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    for rule in rules:
        regex_parts = [
            f"(?:<{re.escape(name.removesuffix('?'))}>){'?' * name.endswith('?')}"
            for name in rule.sentences
        ]
        sequence = F.regexp_replace(sequence, "".join(regex_parts), f"[{rule.licence}]")
    licences = F.array_distinct(F.regexp_extract_all(sequence, F.lit(r"\[(.+?)\]")))
    return F.when(F.size(sentence_ids) > 0, licences).otherwise(
        _string_array_literal([])
    )


def _has_licence_keyword(lowered: Column) -> Column:
    return reduce(operator.or_, map(lowered.contains, known.LICENCE_KEYWORDS))


def _string_array_literal(values: Sequence[str]) -> Column:
    return F.lit(list(values)).cast("array<string>")
