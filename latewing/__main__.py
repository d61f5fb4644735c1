from latewing.cli import main

main()
