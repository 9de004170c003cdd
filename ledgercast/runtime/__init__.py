"""The session, the file system and intermediate results: what every other package runs on."""
