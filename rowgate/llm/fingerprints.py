"""Fingerprints of documents as hash trees over sections, paragraphs and phrases.

A fingerprint is the tree's root and the short marks of all its other nodes, ``<root>:<sections>``.  Sections
are separated by ``|`` and written ``<mark>><paragraphs>``; paragraphs by ``/`` and written ``<mark>=<phrases>``;
phrases are marks separated by ``.``.  Equal roots mean equal texts; going down the branches whose marks
differ shows where two versions part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A phrase: up to 40 characters, shorter where a sentence ends, so that phrases fall into step again
#: after an edit.
PHRASE = r"[^.!?]{1,40}[.!?]*|[.!?]+"
MARK = 8


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; a null text counts as empty.

    Sections stand between empty lines, paragraphs between line ends.  A leaf is the SHA-256 of a
    phrase, a node that of its children's hashes in order.
    """
    def once(value: Column, use) -> Column:
        """``use(value)`` with ``value`` computed a single time."""
        return F.element_at(F.transform(F.array(value), use), 1)

    def node(hashes: Column, marks: Column, between: str, opening: str) -> Column:
        return once(F.sha2(F.array_join(hashes, ""), 256), lambda own: F.struct(own.alias("hash"), F.concat(
            F.left(own, F.lit(MARK)), F.lit(opening), F.array_join(marks, between)).alias("marks")))

    def paragraph(text: Column) -> Column:
        phrases = F.regexp_extract_all(text, F.lit(PHRASE), F.lit(0))
        return once(F.transform(phrases, lambda phrase: F.sha2(phrase, 256)), lambda leaves: node(
            leaves, F.transform(leaves, lambda leaf: F.left(leaf, F.lit(MARK))), ".", "="))

    sections = F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n"), lambda section: once(
        F.transform(F.split(section, "\n"), paragraph), lambda parts: node(parts.hash, parts.marks, "/", ">")))
    return once(sections, lambda parts: F.concat(
        F.sha2(F.array_join(parts.hash, ""), 256), F.lit(":"), F.array_join(parts.marks, "|")))


def _marks(fingerprint: Column) -> Column:
    """The distinct marks of the phrases; empty paragraphs have none."""
    phrases = F.regexp_replace(F.substring_index(fingerprint, ":", -1), "[0-9a-f]+[>=]", "")
    return F.array_remove(F.array_distinct(F.split(phrases, r"[./|]")), "")


def likeness(one: Column, other: Column) -> Column:
    """From 0 to 1: twice the distinct phrases that two fingerprints share, over those of each.

    Equal roots give 1, and different texts without phrases, such as one and two empty lines, give 0.
    """
    shared = F.size(F.array_intersect(_marks(one), _marks(other)))
    return F.when(F.substring_index(one, ":", 1) == F.substring_index(other, ":", 1), 1.0).otherwise(
        2.0 * shared / F.greatest(F.size(_marks(one)) + F.size(_marks(other)), F.lit(1)))


def changed_paragraphs(one: Column, other: Column) -> Column:
    """The numbers, from 0, of the paragraphs in ``one`` that stand nowhere in ``other``.

    Only sections whose marks differ are looked into.
    """
    def sections(fingerprint: Column) -> Column:
        return F.split(F.substring_index(fingerprint, ":", -1), r"\|")

    def paragraphs(section: Column) -> Column:
        return F.transform(F.split(F.substring_index(section, ">", -1), "/"), lambda p: F.substring_index(p, "=", 1))

    def mark(section: Column) -> Column:
        return F.substring_index(section, ">", 1)

    theirs, known = F.transform(sections(other), mark), F.flatten(F.transform(sections(other), paragraphs))
    differs = F.flatten(F.transform(sections(one), lambda s: F.when(
        F.array_contains(theirs, mark(s)), F.transform(paragraphs(s), lambda p: F.lit(False))).otherwise(
        F.transform(paragraphs(s), lambda p: ~F.array_contains(known, p)))))
    return F.array_compact(F.transform(differs, lambda changed, k: F.when(changed, k)))
