"""Empirical Bayes shrinkage: fit a beta prior across all groups to smooth each group's rate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit

# Bounds on the prior strength, in pseudo-observations. The upper bound applies when groups differ
# only by sampling noise, and still lets a large group's data outweigh the prior.
MIN_PRIOR_STRENGTH = 2.0
MAX_PRIOR_STRENGTH = 1000.0


def prior_mean(groups: DataFrame, events: Column, trials: Column) -> float:
    """Return the mean group rate, unweighted so that a large group cannot dominate the prior."""
    return groups.agg(avg(events / trials)).first()[0] or 0.0


def prior_strength(
    groups: DataFrame, events: Column, trials: Column, mean: Column | float
) -> float:
    """Estimate the prior's alpha + beta given ``mean``, by the beta-binomial method of moments.

    A group's rate has variance ``m (1 - m) (1/n + (1 - 1/n) / (strength + 1))`` around the mean
    ``m``. The first term is sampling variance; the excess (overdispersion) determines the strength.
    """
    variance = lit(mean) * (1 - lit(mean))
    excess_variance, max_excess = groups.agg(
        F.sum(F.pow(events / trials - mean, 2) - variance / trials),
        F.sum(variance * (1 - 1 / trials)),
    ).first()
    if not max_excess or excess_variance <= 0:
        return MAX_PRIOR_STRENGTH
    return min(
        max(max_excess / excess_variance - 1, MIN_PRIOR_STRENGTH), MAX_PRIOR_STRENGTH
    )


def posterior_mean(
    events: Column, trials: Column, mean: Column | float, strength: float
) -> Column:
    """Return the posterior mean, which moves from ``mean`` to the observed rate as trials grow."""
    return (events + lit(mean) * strength) / (trials + strength)
