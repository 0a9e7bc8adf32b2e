"""License notices in documents, found by voting along offset diagonals.

Every notice is a template of words.  Where a document repeats one, its word
grams meet the template's at a constant distance between the two positions, a
diagonal.  Grams are joined once for all templates, counted by diagonal, and
diagonals that inserted or missing words have shifted apart are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm.common import read_table, spaced_words, staged, word_count

GRAM = 2
#: Phrases that count wherever they stand word for word.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Names, notices and passages of common licenses, of any length, found also with a few words changed.
NOTICES = {
    "licensed under the apache license version 2 0": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under the gnu general public license": "gpl",
    "this work is licensed under a creative commons attribution license": "cc-by",
    "this is free and unencumbered software released into the public domain": "public-domain",
    "mit license": "mit",
    "apache license": "apache",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
    "license identifier mit": "mit",
    "license identifier apache": "apache",
    "license identifier bsd": "bsd",
    "license identifier mpl": "mpl",
    "license identifier gpl": "gpl",
    """to deal in the software without restriction including without limitation the rights to use copy modify merge
    publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is
    furnished to do so subject to the following conditions""": "mit",
    """the above copyright notice and this permission notice shall be included in all copies or substantial portions of
    the software""": "mit",
    """the software is provided as is without warranty of any kind express or implied including but not limited to the
    warranties of merchantability fitness for a particular purpose and noninfringement in no event shall the authors or
    copyright holders be liable for any claim damages or other liability whether in an action of contract tort or
    otherwise arising from out of or in connection with the software or the use or other dealings in the
    software""": "mit",
    """redistributions of source code must retain the above copyright notice this list of conditions and the following
    disclaimer""": "bsd",
    """redistributions in binary form must reproduce the above copyright notice this list of conditions and the following
    disclaimer in the documentation and or other materials provided with the distribution""": "bsd",
    """this software is provided by the copyright holders and contributors as is and any express or implied warranties
    including but not limited to the implied warranties of merchantability and fitness for a particular purpose are
    disclaimed in no event shall the copyright holder or contributors be liable for any direct indirect incidental
    special exemplary or consequential damages including but not limited to procurement of substitute goods or services
    loss of use data or profits or business interruption however caused and on any theory of liability whether in
    contract strict liability or tort including negligence or otherwise arising in any way out of the use of this
    software even if advised of the possibility of such damage""": "bsd",
    """unless required by applicable law or agreed to in writing software distributed under the license is distributed on
    an as is basis without warranties or conditions of any kind either express or implied""": "apache",
    """subject to the terms and conditions of this license each contributor hereby grants to you a perpetual worldwide
    non exclusive no charge royalty free irrevocable copyright license to reproduce prepare derivative works of publicly
    display publicly perform sublicense and distribute the work and such derivative works in source or object
    form""": "apache",
    """if a copy of the mpl was not distributed with this file you can obtain one at""": "mpl",
    """this program is free software you can redistribute it and or modify it under the terms of the gnu general public
    license as published by the free software foundation""": "gpl",
    """this program is distributed in the hope that it will be useful but without any warranty without even the implied
    warranty of merchantability or fitness for a particular purpose""": "gpl",
    """anyone is free to copy modify publish use compile sell or distribute this software either in source code form or as
    a compiled binary for any purpose commercial or non commercial and by any means""": "public-domain",
}
#: Share of a notice's grams that must be found, and how far diagonals may lie apart to be merged.
MIN_VOTES = 0.7
MAX_SHIFT = 3
#: Template places whose votes share a long.
BLOCK = 64


def template_grams(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per template gram: ``gram``, ``place``, ``template``, ``label``, ``n_grams``, ``exact``."""
    rows = []
    for number, (text, label) in enumerate([*phrases.items(), *notices.items()]):
        words = text.split()
        grams = [" ".join(words[i:i + GRAM]) for i in range(len(words) - GRAM + 1)]
        if not grams:
            raise ValueError(f"a template needs 2 words or more: {text!r}")
        rows += [(gram, place, number, label, len(grams), number < len(phrases)) for place, gram in enumerate(grams)]
    return spark.createDataFrame(
        rows, "gram string, place int, template int, label string, n_grams int, exact boolean")


def license_places(spark: SparkSession, docs: DataFrame, phrases: dict[str, str] | None = None,
                   notices: dict[str, str] | None = None) -> DataFrame:
    """``doc_id``, ``text_hash``, ``label``, ``exact``, ``at`` (first word, from 0) and ``share`` of every place.

    A phrase must stand whole, on one diagonal.  A notice needs ``MIN_VOTES`` of
    its grams, each counted once, on diagonals at most ``MAX_SHIFT`` apart with two
    votes or more each, and in a span longer by a few words or by the share that may be missing.
    Where a diagonal votes for places its neighbour had already, the notice starts again.
    """
    phrases, notices = PHRASES if phrases is None else phrases, NOTICES if notices is None else notices
    templates = template_grams(spark, phrases, notices)
    words = F.split(F.rtrim(spaced_words(F.col("text"))), " ")
    grams = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words.alias("w"))
             .select("doc_id", "text_hash", F.posexplode(F.arrays_zip(F.col("w").alias("a"), F.slice("w", 2, F.size("w")).alias("b"))))
             .select("doc_id", "text_hash", "pos", F.concat("col.a", F.lit(" "), "col.b").alias("gram")))
    longest = max((len(text.split()) for text in [*phrases, *notices]), default=2)
    where = ["doc_id", "text_hash", "template", "label", "n_grams", "exact"]
    votes = [f"votes{k}" for k in range(-(-(longest - 1) // BLOCK))]
    n_votes = sum((F.bit_count(v) for v in votes[1:]), F.bit_count(votes[0]))
    few = F.least("n_grams", F.lit(2))
    diagonals = (grams.join(F.broadcast(templates), "gram")  # the templates are a short list, whatever the input
                 .groupBy(*where, (F.col("pos") - F.col("place")).alias("diagonal"))
                 .agg(*(F.bit_or(F.expr(f"if(place div {BLOCK} = {k}, shiftleft(1L, place % {BLOCK}), 0L)")).alias(v)
                        for k, v in enumerate(votes)),
                      F.min("pos").alias("at"), F.max("pos").alias("last")))
    diagonals = staged(spark, diagonals.where(n_votes >= few), "license-votes")  # read twice
    whole = (diagonals.where(F.col("exact") & (n_votes == F.col("n_grams")))
             .select("doc_id", "text_hash", "label", "exact", F.col("diagonal").alias("at"), F.lit(1.0).alias("share")))
    along = Window.partitionBy("doc_id", "text_hash", "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal", 1).over(along) > MAX_SHIFT
    for v in votes:
        gap = gap | (F.col(v).bitwiseAND(F.lag(v, 1).over(along)) != 0)
    slack = F.greatest(F.lit(2.0 * MAX_SHIFT), F.col("n_grams") * (1 - MIN_VOTES))
    merged = (diagonals.where("not exact")
              .withColumn("new", F.coalesce(gap.cast("int"), F.lit(1)))
              .withColumn("span", F.sum("new").over(along))
              .groupBy(*where, "span").agg(*(F.bit_or(v).alias(v) for v in votes), F.min("at").alias("at"), F.max("last").alias("last"))
              .withColumn("share", n_votes / F.col("n_grams"))
              .where((F.col("share") >= MIN_VOTES) & (F.col("last") - F.col("at") < F.col("n_grams") + slack))
              .select("doc_id", "text_hash", "label", "exact", "at", "share"))
    return whole.union(merged)


def license_labels(spark: SparkSession, docs: DataFrame, phrases: dict[str, str] | None = None,
                   notices: dict[str, str] | None = None) -> DataFrame:
    """One row per document: its phrase places and the labels of phrases and notices.

    Columns: ``doc_id``, ``n_words``, ``n_base`` (phrase places), ``first_word`` and
    ``last_word`` (smallest and largest of their starts, else null),
    ``base_labels``, ``labels`` (both distinct, sorted, comma-joined) and ``score``
    (largest share of a template found, 0 without one).  Null texts have no words;
    repeated rows keep a row each.
    """
    def joined(labels):
        return F.array_join(F.sort_array(F.collect_set(labels)), ",")

    base = F.col("exact")
    found = (license_places(spark, docs, phrases, notices)
             .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
             .agg(F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("at"))).cast("long").alias("first_word"),
                  F.max(F.when(base, F.col("at"))).cast("long").alias("last_word"),
                  joined(F.when(base, F.col("label"))).alias("base_labels"), joined(F.col("label")).alias("labels"),
                  F.max("share").alias("score")))
    sized = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                        word_count(spaced_words(F.col("text"))).alias("n_words"))
    return (sized.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
            .select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word",
                    "last_word", F.coalesce("base_labels", F.lit("")).alias("base_labels"),
                    F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score")))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices of the whole ``documents`` table."""
    return license_labels(spark, read_table(spark, root, "documents"))
