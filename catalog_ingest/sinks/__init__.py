"""Writers for topics, JSON and text files, and the relational product table."""
