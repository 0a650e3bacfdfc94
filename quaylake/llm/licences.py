"""Recognise known licence texts by the digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, copyright lines and a few spellings.
The canonical form has none of these, so equal digests mean the same licence, and known licences are
found with one hash join. A document is looked up as a whole and by each of its paragraphs and lines, as
a licence is often only a part of it. Whole licence texts and standard headers can begin at any line and
end anywhere: where a line has the first words of one, so much text as they have is looked up too.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.sources.tables import read_table

#: Spellings that licence texts use for the same word.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "behaviour": "behavior",
    "cancelled": "canceled",
    "centre": "center",
    "copyright holder": "copyright owner",
    "copyright holders": "copyright owners",
    "favour": "favor",
    "fulfil": "fulfill",
    "honour": "honor",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "modelled": "modeled",
    "noncommercial": "non commercial",
    "organisation": "organization",
    "per cent": "percent",
    "recognise": "recognize",
    "sub license": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

#: Notices and the first paragraphs of short licences by SPDX identifier.
KNOWN = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:"""),
]

#: Canonical characters from which on a known text may begin and end within a paragraph. What follows a
#: shorter notice can change its meaning ("version 3 or later").
LONG = 150
#: Words before and after the places where licences name their owner, who differs from copy to copy.
OWNER = [("neither the name of", "nor the"), ("neither the names of", "nor the"),
         ("software is provided by", "as is"), ("as is and", "disclaims"), ("in no event shall", "be liable")]


def canonical(text: Column) -> Column:
    """The text in lower case, without copyright lines, punctuation and differing spellings.

    Words and line breaks have one blank before and after them.
    """
    text = F.regexp_replace(text, r"(?im)^[\s#*/;%-]*(?:copyright|\(c\)|©)[^\n]*\d{4}[^\n]*\n?", "")
    words = F.regexp_replace(F.lower(text), r"(?:[^\p{L}\p{N}\n.]|\.(?!\d))+", "  ")
    words = F.concat(F.lit(" "), F.replace(words, F.lit("\n"), F.lit(" \n ")), F.lit(" "))
    for spelling, usual in SPELLINGS.items():
        words = F.replace(words, F.lit(f" {spelling.replace(' ', '  ')} "),
                          F.lit(f" {usual.replace(' ', '  ')} "))
    return F.replace(F.replace(words, F.lit("  "), F.lit(" ")), F.lit("  "), F.lit(" "))


def _joined(text: Column) -> Column:
    """Canonical text of several lines as one line."""
    return F.trim(F.replace(text, F.lit(" \n"), F.lit("")))


def _without_owner(line: Column) -> Column:
    """One line of canonical text without the names of owners (at most 200 characters each).

    Spellings of two words are replaced again, as a line break may have parted them before.
    """
    for spelling, usual in SPELLINGS.items():
        if " " in spelling:
            line = F.replace(line, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    for before, after in OWNER:
        line = F.regexp_replace(line, f" {before} .{{1,200}}? {after} ", f" {before} {after} ")
    return line


def known_licences(spark: SparkSession) -> DataFrame:
    """(licence, text) of the built-in notices, licence texts and headers; add rows to look for more.

    The texts are files named by licence, with a word for the kind of text if a licence has several.
    They leave out titles and instructions for use, which differ between copies.
    """
    files = resources.files("quaylake.llm").joinpath("licence_texts").iterdir()
    texts = [(file.name.removesuffix(".txt").split(" ")[0], file.read_text("utf-8"))
             for file in files if file.name.endswith(".txt")]
    return spark.createDataFrame(KNOWN + sorted(texts), "licence string, text string")


def _opening(line: Column) -> Column:
    return F.substring_index(line, " ", 2)


def _long_parts(lines: Column, known: DataFrame) -> Column:
    """The parts of canonical lines that begin like a long text of ``known`` and are as long as one."""
    found = (known.select(_opening(F.col("line")).alias("opening"), F.length("line").alias("begun"),
                          F.length(_without_owner(F.col("line"))).alias("size"))
             .where(F.col("size") >= LONG).distinct().collect())
    if not found:
        return F.expr("array()").cast("array<string>")
    openings = sorted({row.opening for row in found})
    sizes = F.array(*map(F.lit, sorted({row.size for row in found})))
    # The longest text with room for longer owners. Every line adds a letter and a blank at least.
    most = max(row.begun for row in found) + 200 * len(OWNER)

    def begun(line: Column, at: Column) -> Column:
        rest = F.array_join(F.slice(lines, at + 1, most // 2), " ")
        return F.when(_opening(line).isin(openings), _without_owner(F.left(rest, F.lit(most))))

    def cut(rest: Column) -> Column:
        whole = F.filter(sizes, lambda size: (F.length(rest) >= size)
                         & F.substr(rest, size + 1, F.lit(1)).isin("", " "))
        return F.transform(whole, lambda size: F.left(rest, size))
    return F.flatten(F.transform(F.filter(F.transform(lines, begun), F.isnotnull), cut))


def licence_matches(documents: DataFrame, known: DataFrame) -> DataFrame:
    """The known licences in each row of (doc_id, text), found in whole texts, paragraphs and lines.

    Known texts of at least ``LONG`` characters are also found with other text around them. The files of
    GNU licences end with a sample header, so they give its name too.
    ``known`` has the columns licence and text. Returns doc_id and licences, the sorted names of
    the licences found, for the rows with any. Null and empty texts match nothing, and neither do
    known licences without a text or name. Repeated rows count as one document. Other columns are
    ignored.
    """
    lines = (known.select("licence", _joined(canonical(F.col("text"))).alias("line"))
             .where("licence is not null and line != ''"))
    longest = lines.agg(F.max(F.length("line"))).first()[0] or 0
    text = F.col("canonical")
    parts = F.array_distinct(F.transform(F.concat(
        F.array(text), F.split(text, r"\n \n"), F.split(text, r"\n")), _joined))
    # A longer part can't be a known text, so it needs no digest.
    parts = F.filter(parts, lambda part: F.length(part).between(1, longest))
    parts = F.array_distinct(F.concat(parts, _long_parts(F.col("lines"), lines)))
    units = (documents.where("text is not null")
             .select("doc_id", canonical(F.col("text")).alias("canonical"))
             .select("doc_id", "canonical", F.filter(
                 F.transform(F.split("canonical", r"\n"), lambda line: F.trim(line)),
                 lambda line: line != "").alias("lines"))
             .select("doc_id", F.explode(parts).alias("part")))
    names = (lines.select("licence", F.explode(F.array("line", _without_owner(F.col("line")))).alias("line"))
             .select("licence", F.sha2("line", 256).alias("digest")).distinct())
    return (units.select("doc_id", F.sha2("part", 256).alias("digest"))
            .join(names, "digest").groupBy("doc_id")
            .agg(F.sort_array(F.collect_set("licence")).alias("licences")))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licences named in the documents table."""
    return licence_matches(read_table(spark, root, "documents"), known_licences(spark))
