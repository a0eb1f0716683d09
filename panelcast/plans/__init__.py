"""Jobs: each reads the stored tables under a folder and returns the DataFrame of one report or step."""
