"""Column expressions: ISO-8859-15 decoding, quote-aware field splitting, trimming, time parsing,
zone-free time arithmetic, and the special functions of the gamma fit."""
