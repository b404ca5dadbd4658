"""Domain-free DataFrame operators the reports and the posting job are built from."""
