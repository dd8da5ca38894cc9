-- The trailing shares, computed afresh from the newest version of every contract.
-- replace: raw_contratos with tracked_contracts
FROM supplier_shares
