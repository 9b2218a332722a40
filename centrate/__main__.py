from centrate.cli import main

main()
