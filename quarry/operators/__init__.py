"""DataFrame-to-DataFrame steps that jobs compose: joins that handle hot keys, text counts,
click-log totals, document predicates, profiles, missing data, features, classification,
clustering, property graphs and feed decoding."""
