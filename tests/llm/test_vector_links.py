import numpy as np

from pipewright.llm.vector_links import link_vectors


def brute(ids, vectors, threshold=0.9):
    """(component, number of links) of every row by comparing all pairs."""
    units = []
    for v in vectors:
        x = np.array([np.nan if c is None else c for c in v or []], float)
        units.append(x / np.linalg.norm(x) if len(x) and np.isfinite(x).all() and x.any() else None)
    near = [[j for j, b in enumerate(units) if j != i and a is not None and b is not None and len(a) == len(b) and a @ b >= threshold]
            for i, a in enumerate(units)]
    out = []
    for i in range(len(ids)):
        seen, todo = {i}, [i]
        while todo:
            new = set(near[todo.pop()]) - seen
            seen |= new
            todo += new
        out.append((ids[i], min(ids[j] for j in seen), len(near[i])))
    return sorted(out)


def agrees(frame, ids, vectors, **options):
    got = link_vectors(frame, **options).collect()
    assert sorted((r.vec_id, r.component_id, r.n_links) for r in got) == brute(ids, vectors)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def clusters(rng, n_groups, dims, noise):
    centres = rng.normal(size=(n_groups, dims))
    return [(c + rng.normal(size=dims) * noise).tolist() for c in centres for _ in range(rng.integers(1, 9))]


def test_matches_brute_force_with_odd_rows(spark):
    odd = [None, [], [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 0.0], [2.0, 0.0], [1.0], [3.0], [-1.0], [1e-200, 1e-200]]
    vectors = odd + clusters(np.random.default_rng(1), 60, 12, 0.2)
    ids = list(range(len(vectors)))[::-1]
    frame = spark.createDataFrame(list(zip(ids, vectors)), "vec_id long, vec array<double>")
    vectors[odd.index([1e-200, 1e-200])] = [1.0, 1.0]
    agrees(frame, ids, vectors, block_rows=20)
    assert link_vectors(frame.limit(0)).collect() == []


def test_distant_blocks_are_skipped_without_loss(spark):
    vectors = clusters(np.random.default_rng(5), 120, 3, 0.01)
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, vec array<double>")
    agrees(frame, list(range(len(vectors))), vectors, block_rows=16)


def test_table_matches_brute_force(spark, data_root):
    name = spark.read.parquet(f"{data_root}/sf0.01/embeddings.parquet")
    vector = next(f.name for f in name.schema if f.dataType.typeName() == "array")
    rows = name.select("vec_id", vector).collect()
    agrees(name.withColumnRenamed(vector, "vec"), [r[0] for r in rows], [r[1] for r in rows])
