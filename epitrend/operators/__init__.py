"""``DataFrame -> DataFrame`` building blocks of the release jobs."""
