"""DataFrame -> DataFrame building blocks of the scorecard.

Daily tables hold numerators and denominators at the grain
(report_date, business_unit_l1, business_unit_l2); period figures are sums of
them divided once.  Group keys are used exactly as stored: only the filters
trim, as each table's rule says.
"""

GRAIN = ["report_date", "business_unit_l1", "business_unit_l2"]
