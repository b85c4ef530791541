"""Features of the models hold only what was known at the time, and the models rank well.

All taxpayer ids, dates and amounts are made up for the tests.
"""

from __future__ import annotations

import numpy as np

from tests.builders import frame
from tests.test_balance_and_revenue_cases import A, B, header, movement
from tributa.plans import models


def amendment_history(spark, headers):
    found = models.amendment_features(frame(spark, "cabecera_dj", headers), frame(spark, "detalle_dj", []))
    return {r["anticipo"]: (r["declaraciones_previas"], r["tasa_rect_previa"]) for r in found.collect()}


def test_amendments_count_from_their_filing_on(spark):
    headers = [header(A, m, 0, f"2026-0{m + 1}-10", 10, anticipo=f"20260{m}") for m in (1, 2, 3)]
    assert amendment_history(spark, headers) == {"202601": (0, 0), "202602": (1, 0), "202603": (2, 0)}
    # January is amended after February's return and before March's.
    headers.append(header(A, 9, 1, "2026-03-20", 10))
    assert amendment_history(spark, headers) == {"202601": (0, 0), "202602": (1, 0), "202603": (2, 0.5)}
    # Amendments filed after all returns change no return's features.
    late = [header(A, 10 + m, 2, "2026-12-01", 10, anticipo=f"20260{m}") for m in (1, 2, 3)]
    assert amendment_history(spark, headers + late) == amendment_history(spark, headers)


def test_payments_count_from_their_day_on(spark):
    def history(rows):
        found = models.payment_features(frame(spark, "cuentas_corrientes_detalle", rows)).collect()
        return {r["numero_obligacion_impuesto"]: (r["obligaciones_previas"], r["tasa_tarde_previa"], r["pagada_tarde"]) for r in found}

    debts = [movement(n, 100, 10, f"2026-0{n}-10") for n in (1, 2, 3)]
    paid = [movement(1, 200, -10, "2026-02-20")]
    # The first debt, paid late, is known to be so when the third falls due, not when the second does.
    assert history(debts + paid) == {1: (0, 0, 1), 2: (0, 0, None), 3: (1, 1, None)}
    assert history([*debts, *paid, movement(2, 200, -10, "2026-03-10")])[3] == (1, 1, None)


def test_late_payers_rank_first(spark):
    rng = np.random.default_rng(1)
    rows = []
    for n in range(1, 400):
        late = n % 2
        month = 1 + n // 2 % 11
        rows += [movement(n, 100, 10, f"2025-{month:02}-10", cuit=[A, B][late], numero_cuota=1)]
        rows += [movement(n, 200, -10, f"2025-{month:02}-{rng.integers(11, 28) if late else rng.integers(1, 10):02}", cuit=[A, B][late], numero_cuota=1)]
    scores = models.late_payment_model(frame(spark, "cuentas_corrientes_detalle", rows)).scores.filter("month(vencimiento) > 3").collect()
    assert min(r["probabilidad"] for r in scores if r["cuit"] == B) > max(r["probabilidad"] for r in scores if r["cuit"] == A)


def test_segments_part_unlike_taxpayers(spark):
    headers = [header(f"2{k:010}", k * 100 + m, 0, f"2026-0{m + 1}-10", [1, 10_000_000][k % 2], anticipo=f"20260{m}") for k in range(20) for m in range(1, 2 + 6 * (k % 2))]
    ledger = frame(spark, "cuentas_corrientes_detalle", [movement(1, 100, 1, "2026-01-01", cuit="20000000000")])
    found = models.taxpayer_segments(frame(spark, "cabecera_dj", headers), ledger, k=2).scores.collect()
    assert len(found) == 20
    assert len({(int(r["cuit"]) % 2, r["segmento"]) for r in found}) == 2
