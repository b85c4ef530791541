"""Operators checked against brute force, exact counts or held-out data.

Small graphs and tables are generated in the test; their ids are made up.
"""

from __future__ import annotations

import os
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import D, T, frame
from tests.helpers import duck_for, sf_dir
from tributa import jobs
from tributa.operators.graph import connected_components
from tributa.operators.incremental import keyed_update
from tributa.operators.ordering import with_position
from tributa.plans import headers, models, payment_plans
from tributa.sources.snapshots import read_latest, snapshot_path, write_snapshot


def _brute_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_group = {}
    for member, group in edges:
        by_group.setdefault(group, []).append(member)
        find(member)
    for members in by_group.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {m: find(m) for m in parent}
    smallest = {}
    for m, root in comp.items():
        smallest[root] = min(smallest.get(root, m), m)
    return {m: smallest[root] for m, root in comp.items()}


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 12)), min_size=1, max_size=60))
def test_connected_components_match_union_find(spark, pairs):
    edges = [(f"{m:03d}", g) for m, g in pairs]
    df = spark.createDataFrame(edges, "cuit string, plan_facilidad bigint")
    got = {r.cuit: r.component for r in connected_components(df, "cuit", "plan_facilidad").collect()}
    assert got == _brute_components(edges)


def test_economic_groups_long_chain(spark):
    # A chain a0-a1-...-a20 linked through consecutive plans needs many rounds.
    edges = [(f"a{i:02d}", i) for i in range(21)] + [(f"a{i + 1:02d}", i) for i in range(20)]
    holders = spark.createDataFrame(edges, "cuit string, plan_facilidad bigint")
    out = {r.cuit: (r.grupo, r.miembros) for r in payment_plans.economic_groups(holders).collect()}
    assert set(out.values()) == {("a00", 21)}


def test_connected_components_shuffled_chain(spark):
    # A 40-member chain whose ids are in random order along it, plus a separate pair.
    rng = random.Random(11)
    ids = [f"m{i:02d}" for i in range(40)]
    rng.shuffle(ids)
    edges = [(ids[i], i) for i in range(40)] + [(ids[i + 1], i) for i in range(39)] + [("x1", 100), ("x0", 100)]
    df = spark.createDataFrame(edges, "cuit string, plan_facilidad bigint")
    got = {r.cuit: r.component for r in connected_components(df, "cuit", "plan_facilidad").collect()}
    assert got == _brute_components(edges)


def test_with_position_numbers_a_global_order(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 50), rng.random()) for _ in range(500)]
    df = spark.createDataFrame(rows, "k int, v double").repartition(7)
    out = with_position(df, [F.col("k").asc(), F.col("v").desc()], "pos").collect()
    ordered = sorted(out, key=lambda r: r.pos)
    assert [r.pos for r in ordered] == list(range(1, 501))
    assert [(r.k, -r.v) for r in ordered] == sorted((k, -v) for k, v in rows)


def test_keyed_update_writes_nulls_and_leaves_others(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "id int, s string, n int")
    changes = spark.createDataFrame([(2, None)], "id int, s string")
    got = sorted(map(tuple, keyed_update(target, changes, ["id"]).collect()))
    assert got == [(1, "a", 10), (2, None, 20)]


def test_interrupted_snapshot_is_ignored(spark, scratch_dir):
    df = frame(spark, "transacciones_proceso", [{"transaccion_afip": 1, "procesado": "S"}])
    write_snapshot(df, scratch_dir, "transacciones_proceso")
    # A later write that died before committing leaves a folder without _SUCCESS.
    broken = snapshot_path(scratch_dir, "transacciones_proceso", 2)
    os.makedirs(broken)
    assert read_latest(spark, scratch_dir, "transacciones_proceso").count() == 1
    path = write_snapshot(df.union(df), scratch_dir, "transacciones_proceso")
    assert path.endswith("v000003")
    assert read_latest(spark, scratch_dir, "transacciones_proceso").count() == 2


def _header(cuit, anio, version):
    return {
        "transaccion_afip": anio * 1000 + version,
        "cuit": cuit,
        "anticipo": f"{anio}01",
        "anio": anio,
        "numero_cuota": 1,
        "numero_rectificativa": version,
        "tipo_contri": "C",
    }


def test_partial_snapshot_keeps_other_years(spark, scratch_dir):
    first = frame(spark, "cabecera_dj", [_header("20-1", 2022, 0), _header("20-1", 2023, 0), _header("20-2", 2024, 0)])
    write_snapshot(first, scratch_dir, "cabecera_dj")
    # Replace 2023 with two rows and empty 2024; 2022 stays in the first snapshot.
    second = frame(spark, "cabecera_dj", [_header("20-1", 2023, 0), _header("20-1", 2023, 1)])
    path = write_snapshot(second, scratch_dir, "cabecera_dj", partitions=[2023, 2024])
    assert "anio=2022" not in os.listdir(path)
    got = read_latest(spark, scratch_dir, "cabecera_dj")
    assert got.columns == frame(spark, "cabecera_dj", []).columns
    assert sorted((r.anio, r.numero_rectificativa) for r in got.collect()) == [(2022, 0), (2023, 0), (2023, 1)]
    # A year filter reads only that year's folder.
    assert got.filter(F.col("anio") == 2022).count() == 1
    # A snapshot whose data committed but whose layout was never written is ignored.
    third = snapshot_path(scratch_dir, "cabecera_dj", 3)
    os.makedirs(third)
    open(os.path.join(third, "_SUCCESS"), "w").close()
    assert read_latest(spark, scratch_dir, "cabecera_dj").count() == 3
    fourth = write_snapshot(frame(spark, "cabecera_dj", [_header("20-3", 2022, 0)]), scratch_dir, "cabecera_dj", partitions=[2022])
    assert fourth.endswith("v000004")
    got = read_latest(spark, scratch_dir, "cabecera_dj")
    assert sorted((r.cuit, r.anio) for r in got.collect()) == [("20-1", 2023), ("20-1", 2023), ("20-3", 2022)]


@pytest.fixture(scope="module")
def sf01():
    folder = sf_dir("sf0.01")
    return folder, duck_for(folder)


def test_approx_distinct_filers_within_five_percent(spark, sf01):
    folder, con = sf01
    exact = dict(con.execute("SELECT anticipo, count(DISTINCT cuit) FROM detalle_dj GROUP BY 1").fetchall())
    got = {r.anticipo: r.filers_aprox for r in jobs.approx_distinct_filers_per_period(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_approx_top_carriers_bounds(spark, sf01):
    folder, con = sf01
    counts = dict(con.execute("SELECT cuit_transportista, count(*) FROM tbl_relevamiento_pesado GROUP BY 1").fetchall())
    total = sum(counts.values())
    got = {r.cuit_transportista: r.inspecciones_aprox for r in jobs.approx_top_carriers(spark, folder).collect()}
    for c, n in counts.items():
        if n >= 0.01 * total:
            assert c in got
        if n < 0.009 * total:
            assert c not in got
    for c, v in got.items():
        assert abs(v - counts[c]) <= 0.05 * counts[c]


def test_approx_tax_quantiles_rank_error(spark, sf01):
    folder, con = sf01
    values = {}
    for anio, v in con.execute(
        "SELECT anio, impuesto_determinado FROM cabecera_dj WHERE tipo_contri = 'Convenio' "
        "AND impuesto_determinado IS NOT NULL"
    ).fetchall():
        values.setdefault(anio, []).append(v)
    for r in jobs.approx_tax_quantiles(spark, folder).collect():
        xs = sorted(values[r.anio])
        n = len(xs)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            slack = max(1, 0.01 * n)
            positions = [i + 1 for i, x in enumerate(xs) if x == got]
            assert positions and any(abs(p - q * n) <= slack for p in positions)


def test_sampled_tax_estimate_is_close_to_exact(spark):
    # A made-up population of 20,000 headers with known yearly totals.
    rng = random.Random(9)
    rows = [
        {"transaccion_afip": i, "tipo_contri": "Convenio", "cuit": str(i % 500), "anticipo": "202401", "anio": 2024,
         "numero_cuota": 1, "numero_rectificativa": 0, "impuesto_determinado": D(round(rng.uniform(0, 1000), 2))}
        for i in range(20000)
    ]
    exact = sum(float(r["impuesto_determinado"]) for r in rows)
    est = headers.sampled_tax_estimate(frame(spark, "cabecera_dj", rows), fraction=0.1).collect()[0]
    assert abs(float(est.impuesto_estimado) - exact) <= 4 * est.error_estandar


def test_amendment_model_ranks_held_out_returns(spark):
    # Made-up returns: taxpayers 0-99 amend most periods, 100-199 almost never.
    rng = random.Random(1)
    hdr = []
    tx = 0
    for cuit in range(200):
        prone = cuit < 100
        for month in range(1, 13):
            tx += 1
            anticipo = f"2024{month:02d}"
            base = {"tipo_contri": "Convenio", "cuit": f"{cuit:011d}", "anticipo": anticipo, "anio": 2024,
                    "numero_cuota": month, "fecha_presentacion": T(f"2024-{month:02d}-20"),
                    "anticipo_fecha": T(f"2024-{month:02d}-01").date(), "impuesto_determinado": D(100)}
            hdr.append({**base, "transaccion_afip": tx, "numero_rectificativa": 0})
            if rng.random() < (0.8 if prone else 0.05):
                tx += 1
                hdr.append({**base, "transaccion_afip": tx, "numero_rectificativa": 1})
    heads = frame(spark, "cabecera_dj", hdr)
    lines = frame(spark, "detalle_dj", [])
    feats = models.amendment_features(heads, lines)
    train = feats.filter(F.col("anticipo") <= "202409")
    test = feats.filter(F.col("anticipo") > "202409")
    model = models._classifier(models.AMENDMENT_FEATURES, "rectificada").fit(train)
    scored = model.transform(test).select("rectificada", models._positive_probability(None).alias("p")).collect()
    pos = [r.p for r in scored if r.rectificada == 1]
    neg = [r.p for r in scored if r.rectificada == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert wins / (len(pos) * len(neg)) > 0.8


def test_return_anomaly_scores_match_brute_force(spark):
    import math

    rows = []
    bases = [100, 101, 99, 100, 102, 500]
    for i, b in enumerate(bases):
        rows.append({"cuit": "1", "anticipo": f"2024{i + 1:02d}", "anio": 2024, "numero_cuota": i + 1,
                     "numero_rectificativa": 0, "actividad": "A", "tipo_contrib": "C", "tratamiento": "G",
                     "regimen": "CM", "base_imponible": D(b), "alicuota_declarada": D("1.0"), "impuesto": D(1)})
    out = {r.anticipo: r for r in models.return_anomaly_scores(frame(spark, "detalle_dj", rows)).collect()}
    def lower_median(xs):
        xs = sorted(xs)
        return xs[math.ceil(0.5 * len(xs)) - 1]

    med = lower_median(bases)
    mad = lower_median(abs(b - med) for b in bases)
    for i, b in enumerate(bases):
        r = out[f"2024{i + 1:02d}"]
        assert r.z_base == pytest.approx(0.6745 * abs(b - med) / mad)
    assert out["202406"].anomala and not out["202401"].anomala
