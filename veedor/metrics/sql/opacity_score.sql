-- The opacity score with its mark.
SELECT y.*, (rf19_score > cutoff) IS TRUE AS rf19_no_evaluable
FROM opacity_fractions y JOIN cutoffs ON umbral = 'rf19_no_evaluable'
