SELECT * FROM ${custody_chains}
