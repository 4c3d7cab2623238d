"""Readers: files and tables (``files``), topics and subscriptions
(``topics``), change-cursor extraction (``incremental``) and the catalog
(``catalog``)."""
