"""Loss, residual, penalty and sampling expressions of the linear trainers.

Margins are ``m = w . x`` (no intercept).  For a gradient step with rate ``eta``
and mean gradient ``g``:

* NONE:  ``w <- w - eta * g``
* L2:    ``w <- (1 - eta * lambda) * w - eta * g``
* L1:    ``v = w - eta * g``; ``w <- sign(v) * max(0, |v| - eta * lambda)``
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

LOSSES = ("logistic", "squared", "hinge")
PENALTIES = ("NONE", "L1", "L2")


def normalize_penalty(reg_type: str | None) -> str:
    """Penalty name read ignoring case and surrounding blanks."""
    name = (reg_type or "NONE").strip().upper()
    if name not in PENALTIES:
        raise ValueError(f"unknown penalty {reg_type!r}; expected NONE, L1 or L2")
    return name


def check_loss(loss: str) -> str:
    name = loss.strip().lower()
    if name not in LOSSES:
        raise ValueError(f"unknown loss {loss!r}; expected one of {LOSSES}")
    return name


def residual_sql(loss: str, margin: str = "margin", label: str = "label") -> str:
    """SQL text of the per-example factor ``r`` whose gradient contribution is ``r * x``.

    logistic: ``sigmoid(m) - y``; squared: ``2 (m - y)``; hinge with
    ``s = 2y - 1``: ``-s`` when ``s m < 1``, else 0.
    """
    if loss == "logistic":
        return f"(1.0D / (1.0D + exp(-{margin})) - {label})"
    if loss == "squared":
        return f"(2.0D * ({margin} - {label}))"
    if loss == "hinge":
        s = f"(2.0D * {label} - 1.0D)"
        return f"(CASE WHEN {s} * {margin} < 1.0D THEN -{s} ELSE 0.0D END)"
    raise ValueError(f"unknown loss {loss!r}")


def residuals(loss: str, margin: np.ndarray, label: np.ndarray) -> np.ndarray:
    """The factors of ``residual_sql`` for arrays of margins and labels."""
    if loss == "logistic":
        with np.errstate(over="ignore"):  # exp overflows to infinity, which gives the right limit 0
            return 1.0 / (1.0 + np.exp(-margin)) - label
    if loss == "squared":
        return 2.0 * (margin - label)
    if loss == "hinge":
        s = 2.0 * label - 1.0
        return np.where(s * margin < 1.0, -s, 0.0)
    raise ValueError(f"unknown loss {loss!r}")


def updated_weights(weights: np.ndarray, grad: np.ndarray, eta: float, reg_param: float | np.ndarray,
                    penalty: str) -> np.ndarray:
    """The weights after a step with rate ``eta`` and mean gradient ``grad``."""
    if penalty == "L2":
        weights = (1.0 - eta * reg_param) * weights
    moved = weights - eta * grad
    if penalty == "L1":
        return np.sign(moved) * np.maximum(0.0, np.abs(moved) - eta * reg_param)
    return moved


def updated_weight_sql(weight: str, grad: str, eta: float, reg_param: float, penalty: str) -> str:
    """SQL text of the new weight after a step with rate ``eta`` and mean gradient ``grad``."""
    eta_s = repr(float(eta)) + "D"
    lam_s = repr(float(reg_param)) + "D"
    if penalty == "NONE":
        return f"({weight} - {eta_s} * {grad})"
    if penalty == "L2":
        return f"((1.0D - {eta_s} * {lam_s}) * {weight} - {eta_s} * {grad})"
    if penalty == "L1":
        v = f"({weight} - {eta_s} * {grad})"
        shrunk = f"greatest(0.0D, abs({v}) - {eta_s} * {lam_s})"
        return f"(CASE WHEN {v} > 0 THEN {shrunk} WHEN {v} < 0 THEN -{shrunk} ELSE 0.0D END)"
    raise ValueError(f"unknown penalty {penalty!r}")


def sample_draw_sql(seed: int, iteration: int, path: str = "path", pos: str = "pos") -> str:
    """SQL text of ``sample_draw`` for a fixed seed and iteration."""
    return (
        f"CAST(conv(substring(md5(concat_ws(':', '{int(seed)}', '{int(iteration)}', {path}, "
        f"CAST({pos} AS STRING))), 1, 8), 16, 10) AS BIGINT)"
    )


def logistic_loss(margin: Column, label: Column) -> Column:
    """``ln(1 + exp(m))`` for label 0 and ``ln(1 + exp(-m))`` for label 1, without overflow.

    With ``z = (1 - 2y) m`` both are ``ln(1 + exp(z)) = max(z, 0) + ln(1 + exp(-|z|))``.
    """
    z = (F.lit(1.0) - F.lit(2.0) * label) * margin
    return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))


def hinge_loss(margin: Column, label: Column) -> Column:
    s = F.lit(2.0) * label - F.lit(1.0)
    return F.greatest(F.lit(0.0), F.lit(1.0) - s * margin)


def predicted_class(margin: Column) -> Column:
    """1.0 when the margin is positive, else 0.0 (a zero margin is class 0)."""
    return F.when(margin > F.lit(0.0), F.lit(1.0)).otherwise(F.lit(0.0))


def sample_draw(seed: Column | int, iteration: Column | int, path: Column, pos: Column) -> Column:
    """Repeatable draw in [0, 2^32) for a mini-batch sample.

    The first 8 hexadecimal digits of the lowercase MD5 of ``seed:t:path:pos``,
    read as an unsigned number.  An example is in the batch of iteration ``t``
    when the draw is below ``fraction * 2^32``.
    """
    seed_c = seed if isinstance(seed, Column) else F.lit(int(seed))
    it_c = iteration if isinstance(iteration, Column) else F.lit(int(iteration))
    text = F.concat_ws(":", seed_c.cast("string"), it_c.cast("string"), path, pos.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def sample_threshold(fraction: float) -> float:
    return float(fraction) * 4294967296.0
