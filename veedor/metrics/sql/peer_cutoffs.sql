-- The cutoffs for each buyer's administrative level.
SELECT nit_entidad AS buyer, umbral, cutoff FROM buyers JOIN cutoffs ON grupo = orden
