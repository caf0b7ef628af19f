"""Audits of input data, sales credit and ledgers, for use before and after a pay run."""
