"""Test deobfuscation and toxicity scoring. The insults and their obfuscated forms are synthetic test data."""

from __future__ import annotations

import random
import zlib
from itertools import product

import pytest
from pyspark.sql.functions import col, crc32

from gridlens.llm import deobfuscation
from gridlens.llm.corpus import read_table
from gridlens.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.llm.texts import make_documents, generate_text, with_conflicting_columns


@pytest.fixture(scope="module")
def model(spark, large_sample_folder) -> ToxicityModel:
    docs_df, labels_df = (
        read_table(spark, large_sample_folder, name) for name in ("documents", "labels")
    )
    return fit_toxicity(
        docs_df, labels_df.filter(crc32(col("doc_id").cast("string")) % 5 != 0)
    )


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("the 1d10t and the M0R0N", "the idiot and the moron"),
        ("the $tup1d c1own", "the stupid clown"),
        ("the i d i o t is t.r.a.s.h", "the idiot is trash"),
        ("the stuuuuupid idiooooot", "the stupid idiot"),
        ("the p 4 t h 3 t 1 c scum", "the pathetic scum"),
        ("worthless in 2024, a 10 of 15", "worthless in 2024, a 10 of 15"),
        ("世 界 ааа", "世 界 ааа"),
    ],
)
def test_decoder_deobfuscates_words_and_preserves_plain_text(model, disguised, plain):
    assert deobfuscation.make_decoder(model.characters)(disguised) == plain


def test_segmented_decoding_finds_globally_optimal_lattice_path(model):
    rng = random.Random(0)
    decode = deobfuscation.make_decoder(model.characters)
    n_symbols = deobfuscation._NUM_SYMBOLS

    def compute_trigram_cost(text: str) -> float:
        symbols = deobfuscation._CODE_TO_SYMBOL[deobfuscation._to_code_points(text)]
        return model.characters[
            (symbols[:-2] * n_symbols + symbols[1:-1]) * n_symbols + symbols[2:]
        ].sum(dtype=float)

    for _ in range(150):
        text = "\n\n" + "".join(rng.choices("tthhee10 .", k=9)) + "\n\n"
        drop_types, ambiguous_positions = deobfuscation._build_lattice(
            deobfuscation._to_code_points(text)
        )
        arcs = [[(character, 0.0)] for character in text]
        for i in ambiguous_positions:
            arcs[i] += [
                (c, deobfuscation._LOOKALIKE_COST)
                for c in deobfuscation.LOOKALIKES.get(text[i], "")
            ]
            arcs[i] += (
                [("", deobfuscation._DROP_COSTS[drop_types[i]])]
                if drop_types[i]
                else []
            )
        costs = {}
        for path in product(*arcs):
            candidate = "".join(character for character, _ in path)
            cost = compute_trigram_cost(candidate) + sum(
                arc_cost for _, arc_cost in path
            )
            costs[candidate[2:-2]] = min(cost, costs.get(candidate[2:-2], cost))
        assert costs[decode(text[2:-2])] == pytest.approx(min(costs.values()))


def test_held_out_precision_and_recall(spark, large_sample_folder, model):
    labels = read_table(spark, large_sample_folder, "labels").collect()
    held_out_labels = {
        row.doc_id: row.toxic
        for row in labels
        if zlib.crc32(str(row.doc_id).encode()) % 5 == 0
    }
    docs_df = read_table(spark, large_sample_folder, "documents").filter(
        col("doc_id").isin(*held_out_labels)
    )
    flagged_ids = {
        row.doc_id
        for row in score_toxicity(docs_df, model)
        .filter("score >= 0.5")
        .select("doc_id")
        .collect()
    }
    toxic_ids = {doc_id for doc_id, label in held_out_labels.items() if label}
    assert len(flagged_ids & toxic_ids) >= 0.9 * len(toxic_ids) and len(
        flagged_ids & toxic_ids
    ) >= 0.95 * len(flagged_ids)


def test_obfuscation_does_not_change_score_and_edge_cases_are_not_flagged(spark, model):
    plain = "the idiot and the stupid moron is trash"
    obfuscated = "the 1d10t and the s t u p i d m0r0n is traaaaash"
    long_text = f"{generate_text(1, 20_000)} {obfuscated * 3}"
    rows = [
        (1, plain),
        (1, obfuscated),
        (2, long_text),
        (None, None),
        (3, ""),
        (4, "the of"),
    ]
    scored = score_toxicity(
        with_conflicting_columns(
            make_documents(spark, rows), "score", "restored", "terms"
        ),
        model,
    ).collect()
    assert scored[0].score == scored[1].score
    assert [row.score >= 0.5 for row in scored] == [
        True,
        True,
        True,
        False,
        False,
        False,
    ]
