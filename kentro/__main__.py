from kentro.cli import main

main()
