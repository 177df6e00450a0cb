"""DataFrame -> DataFrame operators: labelling, compiling, audits and reports."""
