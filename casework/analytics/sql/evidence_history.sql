SELECT * FROM ${evidence_custody_hist} WHERE evidence_id = 10
