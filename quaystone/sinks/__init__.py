"""Writers: files (``files``), location-switched catalog tables
(``tables``), topics (``topics``) and exactly-once stream sinks
(``streams``)."""
