"""Writers: report folders, topic publishers and the routed export sink."""
