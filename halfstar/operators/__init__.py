"""DataFrame operators, independent of the data folder layout.

Data preparation
    ``parsing``, ``catalogue``, ``quality``, ``cleaning``, ``sampling``, ``splits``, ``incremental``
Profiling and reporting
    ``profiles``, ``charts``, ``trend``, ``sketches``, ``graph``, ``reports``
Additive model
    ``effects`` fits a single model, ``family`` fits multiple model structures, and ``sweep`` uses ``residual_sums``
    to fit multiple regularization strengths. ``tuning``, ``comparison`` and ``diagnostics`` build on them;
    ``ridge`` fits the effects jointly, and ``history`` fits point-in-time models.
Residual modeling
    ``similarity``, ``neighbours``, ``factors``, ``blend``, ``components``, ``segments``, ``stars``
Recommendation
    ``recommend`` uses a global ranking, ``retrieval`` uses latent factors
Utilities for large and skewed tables
    ``lookup``, ``skew``, ``matching``, ``blocks``, ``ranking``
"""
