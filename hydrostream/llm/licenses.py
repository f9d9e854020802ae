"""Finding licence notices by diagonal voting.

Every pair of neighbouring words of a text is joined to the places it has in
the known notices.  A match votes for its diagonal, the difference between its
place in the text and in the notice.  A notice that stands in the text piles
its votes on one diagonal, or on neighbouring ones where words were added or
left out; these are merged and verified by the share of the notice they cover.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrostream.llm import words as W

#: Phrases that count wherever they stand word for word.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

#: Notices as their licences or projects word them, by label.
NOTICES = [
    ("apache", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are "
            "permitted provided that the following conditions are met"),
    ("cc", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms "
            "of the gnu general public license as published by the free software foundation"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
            "software and associated documentation files"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
]

#: Diagonals that differ by no more are merged.
SLACK = 3
LEAST_COVERED = 0.8


def _pairs(column: pa.Array):
    """Hashes of neighbouring words of each text, as one array and its bounds."""
    for _, data, offsets in W.pieces(column):
        data = W.LOWER[data]
        words = W.find_words(data, offsets, W.NOT_ALPHANUMERIC)
        hashes = W.SpanHasher(data)(words.starts, words.ends)
        owners = words.documents
        together = np.flatnonzero(owners[1:] == owners[:-1])
        yield words.counts, W.shingle_hashes(hashes, 2)[together]


def _templates(spark) -> DataFrame:
    """One row per word pair of each phrase and notice: a small, fixed table."""
    texts = [*((label, text, True) for label, text in PHRASES.items()),
             *((label, text, False) for label, text in NOTICES)]
    rows = []
    for k, (label, text, phrase) in enumerate(texts):
        (_, pairs), = _pairs(pa.array([text]))
        if len(pairs) > 63:
            raise ValueError(f"notice too long for a mask of its places: {text}")
        rows += [(k, label, phrase, len(pairs), at, 1 << at, int(p)) for at, p in enumerate(pairs.view(np.int64))]
    return spark.createDataFrame(
        rows, "template int, label string, phrase boolean, pairs int, at int, bit long, pair long")


def license_report(documents: DataFrame) -> DataFrame:
    """Licence labels of every document, from exact phrases and whole notices.

    Words are runs of letters, digits and characters beyond ASCII, after
    lower-casing A-Z.  n_base counts the places where a phrase stands word for
    word, first_word and last_word are the least and greatest of their word
    numbers, and base_labels their labels.  ``labels`` adds those of notices
    covered by four fifths or more; ``score`` is the greatest share covered of
    any phrase or notice, 0 where none matches.  Null texts are empty, other
    columns are ignored; needs doc_id (unique, not null) and text.
    """
    def pairs(batches):
        for batch in batches:
            row = 0
            for counts, hashes in _pairs(batch["text"]):
                ends = np.concatenate([[0], np.cumsum(np.maximum(counts - 1, 0))])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, len(counts)), pa.array(counts), pa.ListArray.from_arrays(
                        pa.array(ends, pa.int32()), pa.array(hashes.view(np.int64)))],
                    ["doc_id", "n_words", "pairs"])
                row += len(counts)

    found = documents.select("doc_id", "text").mapInArrow(
        pairs, "doc_id long, n_words long, pairs array<long>")
    # Each document's number of words travels as a vote of its own, without a template.
    votes = found.select("doc_id", "n_words", F.posexplode(
        F.concat(F.array(F.lit(None).cast("long")), "pairs")).alias("place", "pair")).join(
        F.broadcast(_templates(documents.sparkSession)), "pair", "left").where(
        "template is not null or place = 0")
    # Places of a notice are counted once each, however often they stand in a span.
    diagonals = votes.groupBy("doc_id", "template", "label", "phrase", "pairs", (
        F.col("place") - 1 - F.col("at")).alias("diagonal")).agg(
        F.bit_or("bit").alias("covers"), F.max("n_words").alias("n_words"))
    near = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.col("phrase") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(near) > SLACK, F.lit(True))
    spans = diagonals.withColumn("_new", apart.cast("int")).withColumn("span", F.sum("_new").over(near)).groupBy(
        "doc_id", "template", "label", "phrase", "pairs", "span").agg(
        F.min("diagonal").alias("start"), F.coalesce(F.bit_count(F.bit_or("covers")), F.lit(0)).alias("votes"),
        F.max("n_words").alias("n_words"))
    covered = F.when(F.col("pairs") > 0, F.least(F.lit(1.0), F.col("votes") / F.col("pairs"))).otherwise(0.0)
    spans = spans.withColumn("covered", covered)
    base = F.col("phrase") & (F.col("votes") == F.col("pairs"))
    named = base | (~F.col("phrase") & (F.col("covered") >= LEAST_COVERED))

    def labels(which):
        return F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")

    return spans.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        labels(base).alias("base_labels"), labels(named).alias("labels"),
        F.coalesce(F.max("covered"), F.lit(0.0)).alias("score"))
