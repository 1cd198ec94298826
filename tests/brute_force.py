"""Single-node reference implementations used to validate the distributed statistics and models."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from numpy.polynomial.polynomial import polyval

NODES, WEIGHTS = np.polynomial.legendre.leggauss(400)


def integrate(func, low, high):
    return (high - low) / 2 * WEIGHTS @ func(low + (high - low) * (NODES + 1) / 2)


def normal_sf(z):
    return math.erfc(z / math.sqrt(2)) / 2


def f_tail(f, d1, d2):
    """Compute the F survival function, substituting tan(angle)^2 = d1 f / d2 for a smooth integrand."""

    def density(angle):
        return np.sin(angle) ** (d1 - 1) * np.cos(angle) ** (d2 - 1)

    start = math.atan(math.sqrt(d1 * f / d2))
    return integrate(density, start, math.pi / 2) / integrate(density, 0, math.pi / 2)


def shapiro(values):
    x, n = np.sort(values), len(values)
    if n < 3 or x[0] == x[-1]:
        return None, None
    m = np.array([NormalDist().inv_cdf((i + 0.625) / (n + 0.25)) for i in range(n)])
    corrections = [
        [0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056],
        [0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633],
    ]
    a = m / np.linalg.norm(m)
    if n > 3:
        n_tail = 2 if n > 5 else 1
        for i in range(n_tail):
            a[-1 - i] += polyval(n**-0.5, corrections[i])
            a[i] = -a[-1 - i]
        inner = m[n_tail:-n_tail]
        a[n_tail:-n_tail] = (
            inner / np.linalg.norm(inner) * math.sqrt(1 - 2 * a[:n_tail] @ a[:n_tail])
        )
    w = min(np.corrcoef(a, x)[0, 1] ** 2, 1)
    if n == 3:
        return w, 6 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75)))
    if n <= 11:
        y = -math.log(-2.273 + 0.459 * n - math.log(1 - w))
        mean = polyval(n, [0.5440, -0.39978, 0.025054, -0.0006714])
        log_std = polyval(n, [1.3822, -0.77857, 0.062767, -0.0020322])
    else:
        y = math.log(1 - w)
        mean = polyval(math.log(n), [-1.5861, -0.31082, -0.083751, 0.0038915])
        log_std = polyval(math.log(n), [-0.4803, -0.082676, 0.0030302])
    return w, normal_sf((y - mean) / math.exp(log_std))


def anova(groups):
    pooled, k = np.concatenate(groups), len(groups)
    ss_within = sum(len(g) * g.var() for g in groups)
    if ss_within < 1e-18:
        return None, None
    ss_between = sum(len(g) * (g.mean() - pooled.mean()) ** 2 for g in groups)
    f = ss_between / (k - 1) / (ss_within / (len(pooled) - k))
    return f, f_tail(f, k - 1, len(pooled) - k)


def levene(groups):
    return anova([np.abs(g - np.median(g)) for g in groups])


def compute_pooled_ranks(groups):
    pooled = pd.Series(np.concatenate(groups))
    tie_counts = pooled.value_counts().astype(float)
    split_indices = np.cumsum([len(g) for g in groups])[:-1]
    return (
        np.split(pooled.rank().to_numpy(), split_indices),
        len(pooled),
        (tie_counts**3 - tie_counts).sum(),
    )


def kruskal(groups):
    ranks, n, tie_term = compute_pooled_ranks(groups)
    h = 12 / (n * (n + 1)) * sum(r.sum() ** 2 / len(r) for r in ranks) - 3 * (n + 1)
    h = max(h, 0) / (1 - tie_term / (n**3 - n))
    return h, {2: 2 * normal_sf(math.sqrt(h)), 3: math.exp(-h / 2)}[len(groups)]


def mann_whitney(a, b):
    (ranks, _), n, tie_term = compute_pooled_ranks([a, b])
    u = ranks.sum() - len(a) * (len(a) + 1) / 2
    n_pairs = len(a) * len(b)
    std = math.sqrt(n_pairs / 12 * (n + 1 - tie_term / (n * (n - 1))))
    return u, min(1, 2 * normal_sf((abs(u - n_pairs / 2) - 0.5) / std))


def student(a, b):
    dof = len(a) + len(b) - 2
    pooled_var = (len(a) * a.var() + len(b) * b.var()) / dof
    t = (a.mean() - b.mean()) / math.sqrt(pooled_var * (1 / len(a) + 1 / len(b)))
    return t, f_tail(t * t, 1, dof)


def welch(a, b):
    sq_se_a = a.var(ddof=1) / len(a)
    sq_se_b = b.var(ddof=1) / len(b)
    t = (a.mean() - b.mean()) / math.sqrt(sq_se_a + sq_se_b)
    dof = (sq_se_a + sq_se_b) ** 2 / (
        sq_se_a**2 / (len(a) - 1) + sq_se_b**2 / (len(b) - 1)
    )
    return t, f_tail(t * t, 1, dof)


def run_ab_test(a, b):
    normality_p_values = [shapiro(arm)[1] for arm in (a, b)]
    if None in normality_p_values:
        return "untestable", None, None
    if min(normality_p_values) < 0.05:
        test = mann_whitney
    else:
        test = welch if levene([a, b])[1] < 0.05 else student
    return test.__name__, *test(a, b)


def minimize_hinge_loss(x, y, sample_weight, penalty_c):
    """Return the minimum of the linear SVM objective, found by iteratively reweighted least squares."""
    design = np.column_stack([x, np.ones(len(x))]) * y[:, None]
    ridge = np.diag([1.0] * x.shape[1] + [0.0])
    coefs = np.zeros(x.shape[1] + 1)
    for _ in range(3000):
        abs_residual = np.maximum(np.abs(1 - design @ coefs), 1e-6)
        irls_weight = penalty_c * sample_weight / (2 * abs_residual)
        coefs = np.linalg.solve(
            ridge + (design.T * irls_weight) @ design,
            (irls_weight * (1 + abs_residual)) @ design,
        )
    return coefs[:-1] @ coefs[:-1] / 2 + penalty_c * sample_weight @ np.maximum(
        1 - design @ coefs, 0
    )


def fit_ridge(x, y, alpha):
    centred = x - x.mean(axis=0)
    coefs = np.linalg.solve(
        centred.T @ centred + alpha * np.eye(x.shape[1]), centred.T @ y
    )
    return coefs, y.mean() - x.mean(axis=0) @ coefs


def fit_lasso(x, y, alpha):
    """Fit a lasso model by accelerated proximal gradient descent on standardised features."""
    scale = np.where(x.std(axis=0) > 0, x.std(axis=0), 1)
    z = (x - x.mean(axis=0)) / scale
    gram, zty = z.T @ z / len(y), z.T @ y / len(y)
    step = 1 / np.linalg.eigvalsh(gram)[-1]
    coefs = prev_coefs = np.zeros(x.shape[1])
    for _ in range(2000):
        lookahead = coefs + 0.9 * (coefs - prev_coefs)
        updated = lookahead - step * (gram @ lookahead - zty)
        prev_coefs = coefs
        coefs = np.sign(updated) * np.maximum(abs(updated) - step * alpha / scale, 0)
    return coefs / scale, y.mean() - x.mean(axis=0) @ (coefs / scale)


def logistic(x, y):
    """Fit L2-regularised logistic regression (C=1) and return the weights followed by the intercept."""
    design = np.column_stack([x, np.ones(len(x))])
    ridge = np.diag([1.0] * x.shape[1] + [0.0])
    coefs = np.zeros(len(ridge))
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design @ coefs))
        hessian = ridge + (design.T * probs * (1 - probs)) @ design
        coefs -= np.linalg.solve(hessian, ridge @ coefs + (probs - y) @ design)
    return coefs


def fit_predict_tree(x, y, depth):
    """Fit a regression tree with exhaustive split search and return its in-sample predictions."""
    split_masks = [
        column < threshold for column in x.T for threshold in np.unique(column)[1:]
    ]
    predictions = np.full(len(y), y.mean())
    if depth and split_masks:
        left_mask = min(
            split_masks,
            key=lambda mask: sum(
                len(child) * child.var() for child in (y[mask], y[~mask])
            ),
        )
        for mask in (left_mask, ~left_mask):
            predictions[mask] = fit_predict_tree(x[mask], y[mask], depth - 1)
    return predictions


def fit_kernel_svm(x, y, bounds, gamma):
    """Fit an exact RBF-kernel SVM by sequential minimal optimisation and return its decision function."""

    def kernel(rows):
        return np.exp(-gamma * sum((a[:, None] - b) ** 2 for a, b in zip(rows.T, x.T)))

    gram, dual_coefs, gradient = kernel(x), np.zeros(len(x)), y * 1.0
    low = np.minimum(y * bounds, 0)
    high = np.maximum(y * bounds, 0)
    while True:
        i = np.where(dual_coefs < high - 1e-12, gradient, -np.inf).argmax()
        violations = np.where(dual_coefs > low + 1e-12, gradient[i] - gradient, -np.inf)
        if violations.max() < 1e-3:
            return (
                lambda rows: kernel(rows) @ dual_coefs
                + gradient[i]
                - violations.max() / 2
            )
        curvature = np.maximum(2 - 2 * gram[i], 1e-12)
        j = (violations.clip(0) ** 2 / curvature).argmax()
        step = min(
            violations[j] / curvature[j],
            high[i] - dual_coefs[i],
            dual_coefs[j] - low[j],
        )
        dual_coefs[[i, j]] += step, -step
        gradient -= step * (gram[i] - gram[j])
