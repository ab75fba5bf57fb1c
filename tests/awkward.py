"""Small edge-case tables for tests. All data, including the log text, is synthetic."""

from __future__ import annotations

import itertools
import random
from datetime import datetime, timedelta

from tests.helpers import INF, NAN, make_event, make_scored_event

FIXED_TIMESTAMP = datetime(2024, 5, 1, 12)
MAIN_PREFIX = "09_14_07.250113"
UNTAGGED_PREFIX = "17_40_52.004871"


def collisions() -> list[dict]:
    """Return events with no signal in the test split, no classes 2 to 4 in the train split, and a constant `ptj3`."""
    rng = random.Random(1)

    def make_random_event(row_id: int, **overrides: object) -> dict:
        features = {
            name: rng.uniform(180, 400)
            for name in ("etmiss", "m_t", "m_bb", "m_ctcorr", "amt2")
        }
        return make_event(
            row_id, **({"ptj3": 0.1, "file_id": row_id % 7} | features | overrides)
        )

    return [
        *(make_random_event(i, mceventweight=rng.uniform(-0.5, 2)) for i in range(40)),
        *(
            make_random_event(
                100 + i, sample_name="C1N2_Wh_300.0_150.0", event_number=1, m_bb=125.0
            )
            for i in range(6)
        ),
        *(
            make_random_event(
                200 + i,
                sample_name="C1N2_WhTruth_350.0_200.0",
                tree_name="ParticleLevel",
            )
            for i in range(4)
        ),
        make_random_event(300, sample_name="W", event_number=-5, puwgt=0.0),
        make_random_event(301, sample_name="W ", event_number=3),
        make_random_event(302, sample_name="recorded_periodA", mceventweight=None),
        make_random_event(303, tree_name="JetScale_up"),
        make_random_event(304, tree_name="a tree/with=odd:name", file_id=1),
        make_random_event(305, sample_name="st", tree_name="JetScale_up"),
        make_random_event(306, m_t=NAN),
        make_random_event(307, etmiss=INF),
        make_random_event(308, m_bb=-INF, b1_quantile=None),
        make_random_event(309, etmiss=170.0),
        make_random_event(310, entry_no=10_000),
        make_random_event(311, file_id=99),
    ]


def ntuple_files() -> list[dict]:
    def make_tree(name: str | None, *branches: str | None) -> dict:
        return {"tree_name": name, "added_branches": list(branches)}

    trees_per_file = [
        [make_tree("Nominal"), make_tree("ParticleLevel"), make_tree("Unfilled")],
        [
            make_tree("Nominal", None, "x"),
            None,
            make_tree(None, MAIN_PREFIX),
            make_tree("a tree/with=odd:name"),
        ],
        [
            make_tree("Nominal"),
            make_tree("Nominal", f"old_{MAIN_PREFIX}W"),
            make_tree("JetScale_up"),
        ],
        [
            make_tree("Nominal", MAIN_PREFIX.replace(".", "_")),
            {"tree_name": "JetScale_up", "added_branches": None},
        ],
        [make_tree("nominal"), make_tree("ParticleLevel"), make_tree("JetScale_up")],
        None,
        [make_tree("Nominal", f"{UNTAGGED_PREFIX}st")],
    ]
    paths = [
        "/a.root",
        "/b, c.root",
        '/d "e".root',
        "/é.root",
        "/f.root",
        "/g.root",
        "/h.root",
    ]
    return [
        {
            "file_id": i,
            "file_path": path,
            "sample_name": "ttbar",
            "damaged": i == 3,
            "trees": trees,
        }
        for i, (path, trees) in enumerate(zip(paths, trees_per_file))
    ]


def file_lists() -> list[dict]:
    csv_texts = [
        ',/a.root,"/b, c.root","/d ""e"".root",,/a.root,"/a.root",""\r\n/f.root\r\n',
        "/é.root,/f.root,/g.root,/h.root, /a.root,/A.ROOT,",
        "\n/a.root",
        "",
        None,
        ",".join(f"/many/{i}.root" for i in range(3000)) + ",/a.root\n",
    ]
    return [{"list_id": i, "csv_text": text} for i, text in enumerate(csv_texts)]


def jet_events() -> list[dict]:
    rng = random.Random(2)
    angles = [-3.0, 0.5, 2.0, 4.0, -99.0, None, NAN]
    momenta = [30.0, 50.0, 70.0, 0.0, -99.0, None, INF]
    events = [
        {
            "event_id": i,
            "tree_name": rng.choice(["Nominal", ""]),
            "phi_met": rng.choice([0.5, 3.5, 5.0, None]),
        }
        | {f"phi_{k}jet": rng.choice(angles) for k in range(1, 5)}
        | {f"pt_{k}jet": rng.choice(momenta) for k in ("1b", "2b", 1, 2, 3, 4)}
        for i in range(1500)
    ]
    return events + events[:3]


def scored_events() -> list[dict]:
    rng = random.Random(3)
    boundary_scores = [0.0, 0.05, 0.25, 0.5, 0.75, 0.97, 0.98, 0.99, 1.0, -0.25, 1.25]
    sample_names = [
        "C1N2_Wh_300.0_150.0",
        "C1N2_WhTruth_300.0_150.0",
        "C1N2_WhTruth_900.0_0.0",
        "C1N2_Whtruth_300.0_150.0",
    ]
    events = [
        make_scored_event(
            rng.choice([*boundary_scores, rng.random()]),
            rng.randrange(5),
            rng.choice([1e-5, 3e-5, -1e-5, 0.0]) * rng.uniform(1, 2),
            run_name="edges",
            split=rng.choice(["train", "test", "single"]),
            sample_name=rng.choice(sample_names),
            batch_no=rng.randrange(4),
        )
        for _ in range(600)
    ]
    return events + [
        *events[:20],
        *(
            make_scored_event(0.2, label, run_name="tied", split=split)
            for label in (0, 1)
            for split in ("train", "test")
        ),
        *(
            make_scored_event(0.6, 0, w, run_name="cancelling", split=s)
            for w in (1.0, -1.0)
            for s in ("train", "test")
        ),
        *(
            make_scored_event(
                0.995,
                0,
                1e-5,
                run_name="singles only",
                split="single",
                sample_name=name,
            )
            for name in sample_names
        ),
        make_scored_event(0.3, 3, run_name="train/only: 1", split="train"),
        make_scored_event(1.5, 2, run_name="out of range"),
        make_scored_event(0.5, 2, run_name="other split", split="validation"),
        make_scored_event(0.5, 5, run_name="unusable"),
        make_scored_event(0.5, -1, run_name="unusable"),
        make_scored_event(NAN, run_name="unusable"),
        make_scored_event(0.5, weight=INF, run_name="unusable"),
        make_scored_event(0.5, weight=None, run_name="unusable"),
        make_scored_event(0.5, probs=None, run_name="unusable"),
        make_scored_event(0.5, probs=[0.5, 0.5], run_name="unusable"),
        make_scored_event(0.5, factors=[1.0] * 12, run_name="unusable"),
    ]


def make_member(member_id: int, **overrides: object) -> dict:
    metadata = {
        "member_id": member_id,
        "search_id": 1,
        "generation": 0,
        "member_no": member_id,
    }
    metadata["log_path"] = f"{member_id}.out"
    hyperparams = {
        "drop_variables": ["m_t"],
        "lam": 0.5,
        "alpha": 0.1,
        "max_depth": 4,
        "gamma": 0.0,
        "eta": 0.995,
    }
    return (
        metadata
        | hyperparams
        | {"min_child_weight": 0.1, "colsample_bytree": 0.5, "n_rounds": 100}
        | overrides
    )


def search_members() -> list[dict]:
    return [make_member(i) for i in range(9)] + [
        make_member(9, search_id=2, log_path="2.out")
    ]


def make_log_lines(lines_by_path: dict[str, list[str | None]]) -> list[dict]:
    return [
        {
            "file_path": path,
            "line_no": line_no,
            "line_text": text,
            "logged_at": FIXED_TIMESTAMP,
        }
        for path, lines in lines_by_path.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def log_lines() -> list[dict]:
    done = "Done, output saved to "
    significance = "Cumulative significance  C1N2_Wh_"
    lines = make_log_lines(
        {
            "0.out": ["starting", f"50% {done} a \t\r", f"{done}b"],
            "1.out": [f"{done}b"],
            "2.out": [f"{done}c"],
            "3.out": [f"{done}gone"],
            "4.out": [None, "Done, output saved to", "done, output saved to a"],
            "6.out": [f"{done}blank"],
            "7.out": [f"{done}negative"],
            "8.out": [f"{done}b"],
            "stray.out": [f"{done}a", "PValue in a log: 0.01"],
            "a/results.txt": [
                "PValue signal KS: 0.2",
                "PValue background KS:\t.5\r",
                "PValue signal KS: nan",
                "PValue 1e",
                "PValue 1e999",
                "PValue 1d",
                "pvalue 0.01",
                "PValue of the significance Wh_3_: 1.",
                f"{significance}300.0_1: 9",
                f"{significance}3e2_2:  +1.5e0 ",
                f"{significance}300_3: nan",
                f"{significance}pilot: 2",
                f"{significance}400_0: 1: 2",
                "significance Wh_5",
                "x" * 50_000 + " significance Wh_100_: 2",
            ],
            "b/results.txt": [
                f"{significance}{mass}_0: 0.1" for mass in (100.1, 200.2, 300.3, 1e20)
            ],
            "c/results.txt": [
                f"{significance}300.0_150.0: 2",
                "PValue signal KS: 1.9e-1",
            ],
            "blank/results.txt": [None, ""],
            "negative/results.txt": [f"{significance}300.0_150.0: -2"],
        }
    )
    return lines + lines[::3]


def loss_history() -> list[dict]:
    rng = random.Random(4)
    losses = [0.1, 0.2, 0.3, 0.5, 0.9, 100.0, 150.0, None, NAN, INF, -INF]
    return [
        {
            "training_id": training_id,
            "kind": ("net", "boosted")[training_id % 2],
            "step_no": rng.randrange(1 + training_id),
            "test_loss": rng.choice(losses[training_id % 9 :]),
            "logged_at": FIXED_TIMESTAMP + timedelta(seconds=rng.randrange(2)),
        }
        for training_id, _ in itertools.product(range(40), range(30))
    ]


TABLES = (
    collisions,
    ntuple_files,
    file_lists,
    jet_events,
    scored_events,
    search_members,
    log_lines,
    loss_history,
)
