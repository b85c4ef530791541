"""Risk scoring and segmentation for audit selection.

Features are built with DataFrame aggregations and windows; models are Spark
ML estimators, trained distributedly (gradients and cluster statistics are
aggregated across partitions), so neither training nor scoring moves data to
the driver. Every feature of a row uses only information available when the
row happened: amendments and payments count from the day they were made.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributa.functions.expressions import days_between_dates
from tributa.operators.versions import totals_before
from tributa.plans.headers import convenio
from tributa.plans.ledger import DEBT, PAYMENT
from tributa.plans.returns import LINE_KEY, SERIES_KEY, latest_lines


def _log1p_abs(c: Column) -> Column:
    return F.log1p(F.abs(F.coalesce(c.cast("double"), F.lit(0.0))))


@dataclass
class ScoredModel:
    scores: DataFrame
    model: PipelineModel


def _classifier(features: list[str], label: str) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="__raw", handleInvalid="keep"),
            StandardScaler(inputCol="__raw", outputCol="__features", withMean=True, withStd=True),
            LogisticRegression(
                featuresCol="__features", labelCol=label, probabilityCol="__prob", maxIter=50, regParam=0.01
            ),
        ]
    )


def _positive_probability(scored: DataFrame) -> Column:
    return vector_to_array(F.col("__prob"))[1]


# Features of an original return, in model input order.
AMENDMENT_FEATURES = [
    "tasa_rect_previa", "declaraciones_previas", "lineas", "log_base", "log_impuesto", "dias_presentacion", "mes",
]


def amendment_features(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per original Convenio return with its features and whether it was amended.

    * ``declaraciones_previas``: the taxpayer's periods declared before this return was filed;
    * ``tasa_rect_previa``: share of them that had been amended by then;
    * ``lineas``, ``log_base``: lines and total base of the original version;
    * ``log_impuesto``: determined tax; ``dias_presentacion``: days from the
      period's first day to filing; ``mes``: month of the period.
    """
    conv = convenio(headers)
    per_period = conv.groupBy("cuit", "anticipo").agg(
        (F.max("numero_rectificativa") > 0).cast("int").alias("rectificada")
    )
    originals = conv.filter(F.col("numero_rectificativa") == 0).join(per_period, ["cuit", "anticipo"])
    filed = conv.groupBy("cuit", "anticipo").agg(
        F.min("fecha_presentacion").alias("__filed"), F.min(F.when(F.col("numero_rectificativa") > 0, F.col("fecha_presentacion"))).alias("__amended")
    )
    # A period counts as declared from its first filing on, and as amended from its first amendment on.
    events = filed.select("cuit", F.col("__filed").alias("fecha_presentacion"), F.lit(1).alias("declaradas"), F.lit(0).alias("rectificadas")).unionByName(
        filed.select("cuit", F.col("__amended").alias("fecha_presentacion"), F.lit(0).alias("declaradas"), F.lit(1).alias("rectificadas"))
    )
    history = totals_before(events, originals, "cuit", "fecha_presentacion", ["declaradas", "rectificadas"])
    line_stats = (
        lines.filter(F.col("numero_rectificativa") == 0)
        .groupBy("cuit", "anio", "numero_cuota")
        .agg(F.count(F.lit(1)).alias("lineas"), F.sum("base_imponible").alias("__base"))
    )
    feats = (
        originals.join(history, ["cuit", "fecha_presentacion"], "left")
        .join(line_stats, ["cuit", "anio", "numero_cuota"], "left")
        .select(
            "transaccion_afip",
            "cuit",
            "anticipo",
            "rectificada",
            F.coalesce(F.try_divide("rectificadas", "declaradas"), F.lit(0.0)).alias("tasa_rect_previa"),
            F.coalesce(F.col("declaradas").cast("double"), F.lit(0.0)).alias("declaraciones_previas"),
            F.coalesce(F.col("lineas").cast("double"), F.lit(0.0)).alias("lineas"),
            _log1p_abs(F.col("__base")).alias("log_base"),
            _log1p_abs(F.col("impuesto_determinado")).alias("log_impuesto"),
            F.coalesce(days_between_dates("fecha_presentacion", "anticipo_fecha").cast("double"), F.lit(0.0)).alias(
                "dias_presentacion"
            ),
            F.coalesce(F.col("numero_cuota").cast("double"), F.lit(0.0)).alias("mes"),
        )
    )
    return feats


def amendment_risk_model(headers: DataFrame, lines: DataFrame, seed: int = 11) -> ScoredModel:
    """Logistic model of the chance that an original return gets amended, and its scores.

    Trained on every original return with a known outcome; ``probabilidad``
    ranks returns for review.
    """
    feats = amendment_features(headers, lines)
    model = _classifier(AMENDMENT_FEATURES, "rectificada").fit(feats)
    scored = model.transform(feats)
    return ScoredModel(
        scored.select(
            "transaccion_afip", "cuit", "anticipo", "rectificada", _positive_probability(scored).alias("probabilidad")
        ),
        model,
    )


PAYMENT_FEATURES = ["log_deuda", "numero_cuota", "mes_vencimiento", "tasa_tarde_previa", "obligaciones_previas"]


def payment_features(ledger: DataFrame) -> DataFrame:
    """One row per obligation with a due date: features and whether it was paid late.

    Late means first paid after the due date's calendar day. Unpaid
    obligations have no known outcome (``pagada_tarde`` NULL). History
    features use the taxpayer's obligations that were paid before this one's due day.
    """
    rows = ledger.filter(F.col("concepto_cta_cte").isin(DEBT, PAYMENT))
    is_debt = F.col("concepto_cta_cte") == DEBT
    ob = rows.groupBy("numero_obligacion_impuesto").agg(
        F.min("cuit").alias("cuit"),
        F.max(F.when(is_debt, F.col("fecha_vencimiento"))).alias("vencimiento"),
        F.min(F.when(~is_debt, F.col("fecha_movimiento_pago"))).alias("primer_pago"),
        F.sum(F.when(is_debt, F.col("debitos"))).alias("__deuda"),
        F.max("numero_cuota").alias("__cuota"),
    )
    ob = ob.filter(F.col("vencimiento").isNotNull() & F.col("numero_obligacion_impuesto").isNotNull())
    late = F.when(F.col("primer_pago").isNotNull(), (days_between_dates("primer_pago", "vencimiento") > 0).cast("int"))
    ob = ob.withColumn("pagada_tarde", late)
    paid = ob.select("cuit", F.col("primer_pago").cast("date").alias("dia"), F.lit(1).alias("pagadas"), F.col("pagada_tarde").alias("tarde"))
    ob = ob.withColumn("dia", F.col("vencimiento").cast("date"))
    ob = ob.join(totals_before(paid, ob, "cuit", "dia", ["pagadas", "tarde"]), ["cuit", "dia"], "left")
    return ob.select(
        "numero_obligacion_impuesto",
        "cuit",
        "vencimiento",
        "pagada_tarde",
        _log1p_abs(F.col("__deuda")).alias("log_deuda"),
        F.coalesce(F.col("__cuota").cast("double"), F.lit(0.0)).alias("numero_cuota"),
        F.month("vencimiento").cast("double").alias("mes_vencimiento"),
        F.coalesce(F.try_divide("tarde", "pagadas"), F.lit(0.0)).alias("tasa_tarde_previa"),
        F.coalesce(F.col("pagadas").cast("double"), F.lit(0.0)).alias("obligaciones_previas"),
    )


def late_payment_model(ledger: DataFrame) -> ScoredModel:
    """Logistic model of late payment trained on paid obligations; scores every obligation with a due date."""
    feats = payment_features(ledger)
    model = _classifier(PAYMENT_FEATURES, "pagada_tarde").fit(feats.filter(F.col("pagada_tarde").isNotNull()))
    scored = model.transform(feats)
    return ScoredModel(
        scored.select(
            "numero_obligacion_impuesto", "cuit", "vencimiento", "pagada_tarde",
            _positive_probability(scored).alias("probabilidad"),
        ),
        model,
    )


SEGMENT_FEATURES = ["declaraciones", "tasa_rectificacion", "dias_presentacion_medio", "log_impuesto", "log_saldo", "tasa_tarde"]


def taxpayer_profiles(headers: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per taxpayer: filing, amendment and payment behaviour."""
    conv = convenio(headers)
    periods = conv.groupBy("cuit", "anticipo").agg(
        (F.max("numero_rectificativa") > 0).cast("int").alias("__amended"),
        F.min(days_between_dates("fecha_presentacion", "anticipo_fecha")).alias("__delay"),
        F.max("impuesto_determinado").alias("__tax"),
    )
    filing = periods.groupBy("cuit").agg(
        F.count(F.lit(1)).cast("double").alias("declaraciones"),
        F.avg("__amended").alias("tasa_rectificacion"),
        F.avg("__delay").alias("dias_presentacion_medio"),
        F.sum("__tax").alias("__tax_total"),
    )
    pay = payment_features(ledger).groupBy("cuit").agg(F.avg("pagada_tarde").alias("tasa_tarde"))
    balance = ledger.groupBy("cuit").agg(
        F.sum(F.coalesce(F.col("debitos"), F.lit(0)) + F.coalesce(F.col("creditos"), F.lit(0))).alias("__saldo")
    )
    profiles = filing.join(balance, "cuit", "full").join(pay, "cuit", "left")
    return profiles.select(
        "cuit",
        F.coalesce("declaraciones", F.lit(0.0)).alias("declaraciones"),
        F.coalesce("tasa_rectificacion", F.lit(0.0)).alias("tasa_rectificacion"),
        F.coalesce(F.col("dias_presentacion_medio").cast("double"), F.lit(0.0)).alias("dias_presentacion_medio"),
        _log1p_abs(F.col("__tax_total")).alias("log_impuesto"),
        _log1p_abs(F.col("__saldo")).alias("log_saldo"),
        F.coalesce("tasa_tarde", F.lit(0.0)).alias("tasa_tarde"),
    )


def taxpayer_segments(headers: DataFrame, ledger: DataFrame, k: int = 4, seed: int = 5) -> ScoredModel:
    """k-means segments of taxpayers over standardized behaviour profiles."""
    profiles = taxpayer_profiles(headers, ledger)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="__raw"),
            StandardScaler(inputCol="__raw", outputCol="__features", withMean=True, withStd=True),
            KMeans(featuresCol="__features", predictionCol="segmento", k=k, seed=seed),
        ]
    )
    model = pipeline.fit(profiles)
    return ScoredModel(model.transform(profiles).select("cuit", F.col("segmento").cast("int"), *SEGMENT_FEATURES), model)


def return_anomaly_scores(lines: DataFrame, threshold: float = 3.5, accuracy: int = 10_000) -> DataFrame:
    """Robust z-scores of base, rate and tax of every latest return line against its own series.

    For each series (a taxpayer's activity under one type, treatment and regime)
    the median (the lower middle value when the count is even) and the median
    absolute deviation of each measure come from ``percentile_approx``, exact
    for series shorter than ``accuracy``. A
    line's score is its largest ``0.6745·|x − median| / MAD``; lines above
    ``threshold`` are flagged. A measure with MAD 0 scores 0 when equal to
    the median and the threshold plus one otherwise.
    """
    kept = latest_lines(lines)
    measures = {"base_imponible": "z_base", "alicuota_declarada": "z_alicuota", "impuesto": "z_impuesto"}
    med = kept.groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).alias("periodos"),
        *[F.percentile_approx(F.col(m).cast("double"), 0.5, accuracy).alias(f"__med_{m}") for m in measures],
    )
    with_med = kept.join(med, SERIES_KEY)
    mad = with_med.groupBy(*SERIES_KEY).agg(
        *[
            F.percentile_approx(F.abs(F.col(m).cast("double") - F.col(f"__med_{m}")), 0.5, accuracy).alias(
                f"__mad_{m}"
            )
            for m in measures
        ]
    )
    scored = with_med.join(mad, SERIES_KEY)
    zs = {}
    for m, z in measures.items():
        dev = F.abs(F.col(m).cast("double") - F.col(f"__med_{m}"))
        zs[z] = F.when(F.col(m).isNull(), F.lit(None).cast("double")).when(
            F.col(f"__mad_{m}") > 0, F.lit(0.6745) * dev / F.col(f"__mad_{m}")
        ).otherwise(F.when(dev == 0, F.lit(0.0)).otherwise(F.lit(threshold + 1.0)))
    scored = scored.withColumns(zs)
    puntaje = F.greatest(*[F.coalesce(F.col(z), F.lit(0.0)) for z in measures.values()])
    return scored.select(
        *LINE_KEY,
        "numero_rectificativa",
        "base_imponible",
        "alicuota_declarada",
        "impuesto",
        "periodos",
        *measures.values(),
        puntaje.alias("puntaje"),
        (puntaje > threshold).alias("anomala"),
    )
