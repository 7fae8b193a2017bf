"""Column functions shared by the operators: text, JSON, time, seeded draws and signatures."""
