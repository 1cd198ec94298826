"""Model fitting, tuning, feature selection and evaluation.

Every fitted model has ``transform(df)``, which adds a ``prediction`` column that is null if and only
if an input is null. Classifiers use the labels 0 and 1.
"""
