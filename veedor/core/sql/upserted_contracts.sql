-- The raw contracts once all pulls are merged.
FROM merged_contracts
