"""Query plans over the lake: silver tables, the gold table, reports, audits,
behaviour analytics, jobs that write the lake, and the fraud model."""
