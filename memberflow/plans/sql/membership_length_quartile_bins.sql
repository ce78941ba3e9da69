-- Length quartile bins.
SELECT deal_id, months, length_bin_ordinal, length_bin, lower_edge, upper_edge FROM {{_binned_deals}} b
