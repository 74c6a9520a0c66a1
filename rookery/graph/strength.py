"""Bradley-Terry strengths, which adjust each player's results for the strength of their opponents.

A player's expected score is the logistic function of the strength difference. Under a standard normal
prior, the maximum a posteriori (MAP) estimate is reached when every player's residual is zero, where
residual = points - expected points - strength.

Each iteration updates every strength by its residual divided by its curvature, using the step size of
Barzilai and Borwein (1988). A step is halved if its loss exceeds all recent losses. This nonmonotone
line search ensures global convergence (Raydan, 1997).
"""

import math
from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    explode,
    greatest,
    lit,
    log1p,
    try_divide,
)

from rookery.graph.records import (
    PAIR_COLUMNS,
    explode_by_player,
    head_to_head_records,
    with_lead,
)
from rookery.operators.joins import find_hot_keys
from rookery.storage.scratch import LoopState, store

_FIRST_STEP = 0.7
_LOSS_HISTORY_SIZE = 5
# Relative tolerance for floating-point error in sums over many rows.
_SUM_EPSILON = 1e-12


def player_strength_fit(games: DataFrame, tolerance: float = 0.0009) -> DataFrame:
    """Fit the model on finished games and return each player's `n_games`, `points` and `strength`.

    Iterates until every absolute residual is at most `tolerance` * (1 + `n_games`).
    """
    records = store(head_to_head_records(games), "records")
    hot_keys = find_hot_keys(records, PAIR_COLUMNS)
    # `base` and `base_residual` hold the last accepted iterate; `strength` is the trial value.
    strength, base, residual, curvature = map(
        col, ("strength", "base", "residual", "curvature")
    )
    grad_diff = col("base_residual") - residual
    players = records.select(explode(array(*PAIR_COLUMNS)).alias("player")).distinct()
    initial_state = players.withColumns(
        dict.fromkeys(("strength", "base", "base_residual"), lit(0.0))
    )
    state = LoopState(
        _evaluate(initial_state, records, hot_keys),
        "strengths",
        misfit=F.max(F.abs(residual) / (1 + col("n_games"))),
        loss=F.sum("loss"),
        step=try_divide(
            F.sum((strength - base) * grad_diff),
            F.sum(grad_diff * grad_diff / curvature),
        ),
    )

    recent_losses = deque(maxlen=_LOSS_HISTORY_SIZE)
    while state.measured["rows"] and state.measured["misfit"] > tolerance:
        if state.measured["loss"] <= max(recent_losses, default=math.inf) * (
            1 + _SUM_EPSILON
        ):
            recent_losses.append(state.measured["loss"])
            update = (state.measured["step"] or _FIRST_STEP) * residual / curvature
            trial = {
                "strength": strength + update,
                "base": strength,
                "base_residual": residual,
            }
        else:
            trial = {"strength": (strength + base) / 2}
        state.advance(_evaluate(state.table.withColumns(trial), records, hot_keys))
    return state.table.select("player", "n_games", "points", "strength")


def _evaluate(
    trial: DataFrame, records: DataFrame, hot_keys: Sequence[str]
) -> DataFrame:
    """Compute each player's totals, `residual`, `curvature` and `loss` term at the trial strengths."""
    n_games = col("n_games")
    points = col("points")
    lead = col("lead")
    win_prob = 1 / (1 + exp(-lead))
    score_diff = points - n_games * win_prob
    variance = n_games * win_prob * (1 - win_prob)
    log_loss = (
        n_games * (greatest(lead, lit(0.0)) + log1p(exp(-F.abs(lead)))) - points * lead
    )
    contributions = with_lead(
        records, trial.select("player", "strength"), hot_keys
    ).select(
        explode_by_player(
            points=(points, n_games - points),
            surplus=(score_diff, -score_diff),
            variance=(variance, variance),
            surprise=(log_loss, lit(0.0)),
        )
    )
    state_cols = ("strength", "base", "base_residual")
    strength = F.sum("strength")
    combined = trial.select("player", *state_cols).unionByName(
        contributions, allowMissingColumns=True
    )
    return combined.groupBy("player").agg(
        *(F.sum(name).alias(name) for name in (*state_cols, "n_games", "points")),
        (F.sum("surplus") - strength).alias("residual"),
        (F.sum("variance") + 1).alias("curvature"),
        (F.sum("surprise") + strength * strength / 2).alias("loss"),
    )
